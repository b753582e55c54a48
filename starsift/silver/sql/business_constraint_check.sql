SELECT *, bool_and(violations = 0 OR NOT is_enforced) OVER () AS write_allowed
FROM (
    SELECT 'business_id_not_null', true, count(*), count(*) - count(business_id) FROM silver_business
    UNION ALL SELECT 'business_name_not_null', true, count(*), count(*) - count(business_name) FROM silver_business
    UNION ALL SELECT 'stars_in_range', true, count(*), count(*) FILTER (stars < 1 OR stars > 5) FROM silver_business
    UNION ALL SELECT 'business_primary_key', false, count(*), count(*) - count(DISTINCT business_id)
    FROM silver_business
) AS checked(constraint_name, is_enforced, rows_checked, violations)
