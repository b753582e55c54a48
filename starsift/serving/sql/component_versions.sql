SELECT 'evaluation_run' AS component, 'run-current' AS component_id, '4.0.0' AS version_label, count(*) AS row_count
FROM rule_results
UNION ALL SELECT 'risk_model', 'run-current', '1.0.0', count(*) FROM risk_consolidation
UNION ALL SELECT 'rule', rule_version_id, version_label, reviews_evaluated FROM kpi_rule
UNION ALL (
    SELECT DISTINCT ON (layer) 'dq_' || layer, execution_id, NULL, results
    FROM dq_executions WHERE layer IN ('bronze', 'silver')
    ORDER BY executed_at > TIMESTAMPTZ '2024-10-15 00:00:00+00', executed_at DESC, execution_id DESC
)
