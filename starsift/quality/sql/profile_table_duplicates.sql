SELECT table_name, row_count, count(*)::INT AS column_count,
    row_count - distinct_rows AS duplicate_rows, row_count - distinct_keys AS duplicate_keys,
    coalesce((20000 * duplicate_rows + row_count) // nullif(2 * row_count, 0) / 100, 0) AS duplicate_pct,
    (2 * sum(round(complete_pct * 1e2)::BIGINT) + count(complete_pct))
        // nullif(2 * count(complete_pct), 0) / 100 AS avg_complete_pct
FROM (VALUES
    ('raw_reviews', (SELECT count(*) FROM raw_reviews),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_reviews)),
        (SELECT count(*) FROM (SELECT DISTINCT COLUMNS('_id$') FROM raw_reviews))),
    ('raw_businesses', (SELECT count(*) FROM raw_businesses),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_businesses)),
        (SELECT count(*) FROM (SELECT DISTINCT COLUMNS('_id$') FROM raw_businesses))),
    ('raw_users', (SELECT count(*) FROM raw_users),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_users)),
        (SELECT count(*) FROM (SELECT DISTINCT COLUMNS('_id$') FROM raw_users))),
    ('raw_tips', (SELECT count(*) FROM raw_tips),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_tips)),
        (SELECT count(*) FROM (SELECT DISTINCT COLUMNS('_id$') FROM raw_tips))),
    ('raw_checkins', (SELECT count(*) FROM raw_checkins),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_checkins)),
        (SELECT count(*) FROM (SELECT DISTINCT COLUMNS('_id$') FROM raw_checkins)))
) AS sizes(table_name, row_count, distinct_rows, distinct_keys)
JOIN profile_null_columns USING (table_name)
GROUP BY table_name, row_count, distinct_rows, distinct_keys
