SELECT review_id, user_id, business_id,
    count(*) OVER (PARTITION BY user_id) AS user_review_count,
    count(*) OVER (PARTITION BY user_id, business_id) AS user_business_review_count,
    user_business_review_count / user_review_count AS user_business_concentration
FROM silver_review
