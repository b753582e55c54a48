SELECT layer, rule_id, count(*) OVER rule AS results, count(*) FILTER (NOT passed) OVER rule AS failures,
    (20000 * failures + results) // nullif(2 * results, 0) / 100 AS failure_pct,
    min(compliance_pct) OVER rule AS worst_compliance_pct,
    execution_id AS latest_execution_id, compliance_pct AS latest_compliance_pct, threshold_pct AS latest_threshold_pct
FROM (SELECT * REPLACE (lower(layer) AS layer) FROM dq_results)
WINDOW rule AS (PARTITION BY layer, rule_id)
QUALIFY
    row_number() OVER (rule ORDER BY executed_at DESC, execution_id DESC, compliance_pct DESC, threshold_pct DESC) = 1
