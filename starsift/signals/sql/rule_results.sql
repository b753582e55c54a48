-- The free-text reason is left out.
SELECT review_id, rule_id, rule_version_id, 'run-current' AS evaluation_run_id,
    sha256(review_id || '||' || rule_version_id || '||run-current') AS evaluation_id,
    CASE WHEN list_count(tests) < len(tests) THEN 'NOT_EVALUABLE'
         WHEN list_bool_and(tests) THEN 'SIGNAL' ELSE 'NO_SIGNAL' END AS evaluation_result,
    if(evaluation_result = 'SIGNAL', weight, 0) AS risk_score
FROM (
    SELECT *, CASE rule_id
        WHEN 'R001' THEN [user_reviews_30m >= main_limit]
        WHEN 'R002' THEN [rating_deviation >= main_limit]
        WHEN 'R003' THEN [text_repeat_count >= main_limit, text_length >= second_limit]
        WHEN 'R004' THEN [user_review_count >= main_limit, account_age_days BETWEEN 0 AND second_limit]
        WHEN 'R005' THEN [user_business_concentration >= main_limit, user_business_review_count >= second_limit]
        WHEN 'R006' THEN [business_spike_ratio >= main_limit, business_reviews_day >= second_limit]
    END AS tests
    FROM (
        SELECT *, unnest((SELECT list(rule) FROM active_signal_rules AS rule), recursive := true) FROM review_features
    )
)
