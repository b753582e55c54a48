WITH worded AS (SELECT * FROM silver_review JOIN feature_text_repeats USING (review_id))
SELECT review_id, same_text_reviews, same_text_businesses,
    CASE WHEN same_text_reviews IS NULL THEN 'NOT_EVALUABLE'
         WHEN same_text_reviews >= 2 AND same_text_businesses >= 2 THEN 'SIGNAL'
         ELSE 'NO_SIGNAL' END AS evaluation_result
FROM worded
LEFT JOIN (
    SELECT user_id, normalized_text_hash,
        count(*) AS same_text_reviews, count(DISTINCT business_id) AS same_text_businesses
    FROM worded GROUP BY ALL
) USING (user_id, normalized_text_hash)
