SELECT layer, execution_id, grouping(dq_dimension) = 1 AS is_total, dq_dimension, count(*) AS results,
    count(*) FILTER (passed AND error_rows <= 0) AS passes,
    count(*) FILTER (passed AND error_rows > 0) AS warnings,
    count(*) FILTER (NOT passed) AS failures,
    (2 * sum(round(compliance_pct * 1e8)::BIGINT) + 1000000 * count(compliance_pct))
        // nullif(2 * 1000000 * count(compliance_pct), 0) / 100 AS avg_compliance_pct
FROM (SELECT * REPLACE (lower(layer) AS layer) FROM dq_results)
GROUP BY layer, execution_id, ROLLUP (dq_dimension)
