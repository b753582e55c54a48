WITH chosen AS (
    SELECT DISTINCT ON (layer) *, executed_at <= TIMESTAMPTZ '2024-10-15 00:00:00+00' AS in_force
    FROM dq_executions WHERE layer IN ('bronze', 'silver')
    ORDER BY in_force DESC, executed_at DESC, execution_id DESC
), judged AS (
    SELECT count(*) FILTER (layer = 'silver') = 1 AND bool_and(in_force) AS is_linked,
        CASE WHEN NOT is_linked THEN 'NO_VERIFICABLE'
             WHEN sum(critical_failures) FILTER (layer = 'silver') > 0 THEN 'NO_CERTIFICADA'
             WHEN sum(failures) > 0 THEN 'CON_OBSERVACIONES' ELSE 'CERTIFICADA' END AS verdict
    FROM chosen
), summed AS (
    SELECT grouping(layer) = 1 AS is_total, layer, dq_dimension, execution_id, count(*) AS results,
        count(*) FILTER (NOT passed) AS failures,
        coalesce(list_sort(list(DISTINCT rule_id) FILTER (NOT passed)), []) AS failed_rules,
        (2 * sum(round(compliance_pct * 1e8)::BIGINT) + 1000000 * count(*)) // nullif(2000000 * count(*), 0) / 100
            AS avg_compliance_pct
    FROM (SELECT * REPLACE (lower(layer) AS layer) FROM dq_results) SEMI JOIN chosen USING (layer, execution_id)
    GROUP BY GROUPING SETS ((layer, dq_dimension, execution_id), ())
)
SELECT *,
    (SELECT (20000 * count(*) FILTER (NOT has_incomplete_evaluation) + count(*)) // (2 * count(*)) / 100
     FROM gold_review_risk) AS coverage_pct,
    'features-current' AS feature_execution_id, 'risk-current' AS risk_consolidation_id
FROM summed, judged
