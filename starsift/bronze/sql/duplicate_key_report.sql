SELECT 'raw_reviews' AS table_name, review_id AS key_value,
    count(*) AS row_count, count(DISTINCT record) AS variants
FROM (SELECT * EXCLUDE (source_file, source_entity, ingested_at) FROM raw_reviews) AS record
WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_businesses' AS table_name, business_id AS key_value,
    count(*) AS row_count, count(DISTINCT record) AS variants
FROM (SELECT * EXCLUDE (source_file, source_entity, ingested_at) FROM raw_businesses) AS record
WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_users' AS table_name, user_id AS key_value,
    count(*) AS row_count, count(DISTINCT record) AS variants
FROM (SELECT * EXCLUDE (source_file, source_entity, ingested_at) FROM raw_users) AS record
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
