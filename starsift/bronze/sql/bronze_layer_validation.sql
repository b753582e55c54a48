SELECT table_name, expected_entity, total_records, true AS has_lineage, inconsistent_records,
    if(total_records > 0 AND inconsistent_records = 0, 'PASS', 'FAIL') AS check_status,
    bool_and(total_records > 0 AND inconsistent_records = 0) OVER () AS gate_open
FROM (
    SELECT 'raw_reviews', 'review', count(*),
        count(*) FILTER (source_file IS NULL OR ingested_at IS NULL OR source_entity IS DISTINCT FROM 'review')
    FROM raw_reviews
    UNION ALL
    SELECT 'raw_businesses', 'business', count(*),
        count(*) FILTER (source_file IS NULL OR ingested_at IS NULL OR source_entity IS DISTINCT FROM 'business')
    FROM raw_businesses
    UNION ALL
    SELECT 'raw_users', 'user', count(*),
        count(*) FILTER (source_file IS NULL OR ingested_at IS NULL OR source_entity IS DISTINCT FROM 'user')
    FROM raw_users
    UNION ALL
    SELECT 'raw_tips', 'tip', count(*),
        count(*) FILTER (source_file IS NULL OR ingested_at IS NULL OR source_entity IS DISTINCT FROM 'tip')
    FROM raw_tips
    UNION ALL
    SELECT 'raw_checkins', 'checkin', count(*),
        count(*) FILTER (source_file IS NULL OR ingested_at IS NULL OR source_entity IS DISTINCT FROM 'checkin')
    FROM raw_checkins
) AS measured(table_name, expected_entity, total_records, inconsistent_records)
