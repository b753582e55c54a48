WITH filled AS (
    SELECT 'raw_reviews' AS table_name, * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_reviews)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'raw_businesses' AS table_name, * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_businesses)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'raw_users' AS table_name, * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_users)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'raw_tips' AS table_name, * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_tips)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (n)))
    UNION ALL
    SELECT 'raw_checkins' AS table_name, * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM raw_checkins)
    UNPIVOT (filled FOR column_name IN (* EXCLUDE (n)))
)
SELECT * REPLACE (if(null_pct > 0 AND worst_rank <= 15, worst_rank, NULL)::INT AS worst_rank)
FROM (
    SELECT table_name, column_name, ends_with(column_name, '_id') AS is_key, n - filled AS null_rows,
        coalesce((20000 * null_rows + n) // nullif(2 * n, 0) / 100, 0) AS null_pct,
        coalesce((20000 * filled + n) // nullif(2 * n, 0) / 100, 100) AS complete_pct,
        CASE WHEN null_pct >= 50 THEN 'CRÍTICO' WHEN null_pct >= 10 THEN 'ALTO' WHEN null_pct > 0 THEN 'MEDIO' END
            AS null_severity,
        row_number() OVER (ORDER BY null_pct DESC, table_name, column_name) AS worst_rank
    FROM filled
)
