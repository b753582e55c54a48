SELECT review_id, evaluation_run_id, user_id, sha256(user_id) AS user_sk,
    business_id, sha256(business_id) AS business_sk,
    business_name, city, state_code, review_ts::DATE AS review_date, review.stars, review_text, signal_count,
    coalesce(array_to_string(signal_rules, ', '), '') AS signal_rules_csv,
    coalesce(array_to_string(not_evaluable_rules, ', '), '') AS not_evaluable_rules_csv,
    weighted_risk_score, signal_level, requires_investigation, investigation_priority, risk_classification,
    has_incomplete_evaluation
FROM risk_consolidation
JOIN (SELECT review_id, review_ts, stars, review_text FROM silver_review) AS review USING (review_id)
JOIN silver_business USING (business_id)
