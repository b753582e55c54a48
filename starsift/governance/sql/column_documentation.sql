SELECT physical_name, ordinal, data_type, business_description AS column_comment,
    business_description IS NULL AS is_uncommented
FROM physical_columns
LEFT JOIN (
    SELECT DISTINCT ON (physical_name) * FROM data_dictionary WHERE regexp_matches(business_description, '[^ \t-\r]')
    ORDER BY updated_on DESC, business_description DESC
) USING (physical_name)
WHERE layer = 'bronze'
