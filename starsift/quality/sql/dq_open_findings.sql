SELECT layer, execution_id, rule_id, target_table, description, criticality, if(passed, 'WARNING', 'FAIL') AS dq_state,
    CASE WHEN passed THEN 3 WHEN criticality = 'alta' THEN 1 ELSE 2 END AS urgency,
    error_rows, compliance_pct, threshold_pct
FROM (SELECT * REPLACE (lower(layer) AS layer, lower(criticality) AS criticality) FROM dq_results)
JOIN dq_executions USING (layer, execution_id)
LEFT JOIN (SELECT rule_id, description FROM dq_rules) USING (rule_id)
WHERE is_latest AND (NOT passed OR error_rows > 0)
