WITH chosen AS (
    SELECT DISTINCT ON (evaluation_run_id, layer) *, executed_at <= started_at AS in_force
    FROM (SELECT *, unnest(['bronze', 'silver']) AS layer FROM evaluation_runs) JOIN dq_executions USING (layer)
    ORDER BY in_force DESC, executed_at DESC, execution_id DESC
)
SELECT * EXCLUDE (execution_status),
    CASE WHEN execution_status != 'SUCCESS' OR (is_linked AND critical_failures > 0) THEN 'NO_CERTIFICADA'
         WHEN NOT is_linked THEN 'NO_VERIFICABLE'
         WHEN other_failures > 0 THEN 'CON_OBSERVACIONES' ELSE 'CERTIFICADA' END AS verdict
FROM (
    SELECT evaluation_run_id, run.execution_status,
        bronze.execution_id AS bronze_execution_id, silver.execution_id AS silver_execution_id,
        silver.in_force IS TRUE AND bronze.in_force IS NOT FALSE AS is_linked,
        coalesce(silver.critical_failures, 0) AS critical_failures,
        coalesce(bronze.failures, 0) + coalesce(silver.failures - silver.critical_failures, 0) AS other_failures
    FROM evaluation_runs AS run
    LEFT JOIN (FROM chosen WHERE layer = 'bronze') AS bronze USING (evaluation_run_id)
    LEFT JOIN (FROM chosen WHERE layer = 'silver') AS silver USING (evaluation_run_id)
)
