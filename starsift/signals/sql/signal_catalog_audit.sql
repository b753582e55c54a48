WITH active AS (SELECT * FROM signal_rule_versions WHERE upper(version_status) = 'ACTIVE'),
in_use AS (
    SELECT rule_id, count(rule_version_id) AS versions FROM signal_rules LEFT JOIN active USING (rule_id)
    WHERE active_flag GROUP BY rule_id
)
SELECT check_name, coalesce(len(ids), 0)::DOUBLE AS observed, coalesce(list_sort(ids), []) AS offenders,
    ids IS NULL AS passed
FROM (
    SELECT 'orphan_versions', list(rule_version_id) FROM signal_rule_versions ANTI JOIN signal_rules USING (rule_id)
    UNION ALL SELECT 'no_active_version', list(rule_id) FROM in_use WHERE versions = 0
    UNION ALL SELECT 'several_active_versions', list(rule_id) FROM in_use WHERE versions > 1
    UNION ALL SELECT 'unsupported_rules', list(rule_id) FROM in_use WHERE NOT regexp_full_match(rule_id, 'R00[1-6]')
    UNION ALL SELECT 'unreadable_parameters', list(rule_version_id) FROM signal_rule_versions
    WHERE parameters_json != '' AND json_type(try_cast(parameters_json AS JSON)) IS DISTINCT FROM 'OBJECT'
) AS found(check_name, ids)
UNION ALL
SELECT 'active_weight', total::DOUBLE, [], abs(total - 1) <= 0.0001
FROM (SELECT round(coalesce(sum(weight::DECIMAL(28, 14)), 0), 4) AS total FROM active)
