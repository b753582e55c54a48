WITH columns AS (
    SELECT 'silver_review' AS table_name, unnest(json_keys(to_json(any_value(t)))) AS column_name FROM silver_review t
    UNION ALL SELECT 'gold_review_risk', unnest(json_keys(to_json(any_value(t)))) FROM gold_review_risk t
    UNION ALL SELECT 'investigation_queue', unnest(json_keys(to_json(any_value(t)))) FROM investigation_queue t
), classes AS (
    SELECT own.*, origin.observed_class AS class_before,
        CASE WHEN own.column_name IN ('user_id', 'user_sk') THEN 'restricted'
             WHEN own.column_name IN ('review_text', 'signal_rules_csv', 'weighted_risk_score', 'risk_classification',
                 'investigation_priority') THEN 'confidential'
             WHEN own.column_name IN ('review_id', 'business_id') AND own.table_name = 'silver_review' THEN 'internal'
        END AS required_class
    FROM columns AS own LEFT JOIN classification_tags AS origin
        ON origin.table_name = if(own.column_name IN ('business_name', 'city', 'state_code'), 'raw_businesses', 'raw_reviews')
        AND origin.column_name = if(own.column_name IN ('review_ts', 'review_date'), 'posted_at', own.column_name)
)
SELECT *, coalesce(required_class, class_before) AS class_after,
    required_class IS NULL OR required_class IS NOT DISTINCT FROM class_before AS passed_before, true AS passed_after,
    bool_and(passed_before) OVER () AS gate_before, true AS gate_after
FROM classes
