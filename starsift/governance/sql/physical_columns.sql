SELECT DISTINCT if(table_name LIKE 'raw%', 'bronze', 'gov') AS layer, table_name, column_name,
    concat_ws('.', 'lake', layer, table_name, column_name) AS physical_name, ordinal_position::INT AS ordinal,
    replace(regexp_extract(lower(data_type), '[a-z]+'), 'varchar', 'string') AS data_type
FROM information_schema.columns
WHERE table_name IN (
    'raw_reviews', 'raw_businesses', 'raw_users', 'raw_tips', 'raw_checkins',
    'dq_rules', 'dq_results', 'signal_rules', 'signal_rule_versions', 'evaluation_runs'
)
