SELECT rule_id, rule_version_id, coalesce(weight, 0) AS weight,
    coalesce((try_cast(parameters_json AS JSON) ->> main_key)::DOUBLE, threshold) AS main_limit,
    coalesce((try_cast(parameters_json AS JSON) ->> second_key)::DOUBLE, second_default) AS second_limit
FROM signal_rules
JOIN signal_rule_versions USING (rule_id)
JOIN (VALUES
    ('R001', 'min_reviews', 'window_minutes', 30),
    ('R002', 'rating_difference', NULL, NULL),
    ('R003', 'min_repetitions', 'min_text_length', 40),
    ('R004', 'min_reviews', 'account_age_days', 30),
    ('R005', 'concentration', 'min_business_reviews', 3),
    ('R006', 'spike_ratio', 'min_daily_reviews', 10)
) AS limits(rule_id, main_key, second_key, second_default) USING (rule_id)
WHERE active_flag AND upper(version_status) = 'ACTIVE'
