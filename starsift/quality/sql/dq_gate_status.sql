SELECT layer, execution_id, executed_at, len(map_keys(times_run)) AS executed_rules,
    len([times FOR times IN map_values(times_run) IF times > 1]) AS repeated_rules,
    list_sort([id FOR id IN coalesce(expected, []) IF NOT map_contains(times_run, id)]) AS missing_rules,
    list_sort([id FOR id IN map_keys(times_run) IF NOT list_contains(coalesce(expected, []), id)]) AS unexpected_rules,
    critical_failures, len(missing_rules) + len(unexpected_rules) + critical_failures = 0 AS gate_open, is_latest
FROM dq_executions
LEFT JOIN (SELECT lower(trim(layer, ' ')) AS layer, list(rule_id) AS expected FROM dq_rules GROUP BY ALL) USING (layer)
