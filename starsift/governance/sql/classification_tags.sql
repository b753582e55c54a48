SELECT *, required_class IS NULL OR required_class IS NOT DISTINCT FROM observed_class AS passed,
    bool_and(passed) OVER () AS gate_open
FROM (
    SELECT DISTINCT ON (physical_name) table_name, column_name,
        lower(split_part(trim(sensitivity, ' '), ' ', 1)) AS observed_class
    FROM physical_columns JOIN data_dictionary USING (physical_name)
    WHERE layer = 'bronze' AND regexp_matches(sensitivity, '[^ \t-\r]')
    ORDER BY updated_on DESC, observed_class DESC
)
FULL JOIN (VALUES
    ('raw_reviews', 'user_id', 'restricted'), ('raw_reviews', 'review_text', 'confidential'),
    ('raw_reviews', 'review_id', 'internal'), ('raw_reviews', 'business_id', 'internal')
) AS required(table_name, column_name, required_class) USING (table_name, column_name)
