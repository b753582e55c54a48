SELECT *, row_number() OVER (PARTITION BY layer ORDER BY executed_at DESC, execution_id DESC) = 1 AS is_latest
FROM (
    SELECT lower(layer) AS layer, execution_id, max(executed_at) AS executed_at, count(*) AS results,
        count(*) FILTER (NOT passed) AS failures,
        count(*) FILTER (NOT passed AND lower(criticality) = 'alta') AS critical_failures,
        histogram(rule_id) AS times_run
    FROM dq_results GROUP BY ALL
)
