SELECT 'data_stewards' AS viewer_group, user_id, user_name AS shown_name, review_count, fans FROM silver_user
UNION ALL
SELECT 'analysts', user_id, left(user_name, 1) || '****', review_count, fans FROM silver_user
