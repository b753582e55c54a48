SELECT review_id, review_ts::DATE AS review_date, hour(review_ts)::INT AS review_hour,
    (dayofweek(review_ts) + 1)::INT AS review_day_of_week,
    business.stars AS business_stars, abs(review.stars - business.stars) AS rating_deviation,
    (review_ts::DATE - member_since::DATE)::INT AS account_age_days
FROM silver_review AS review
LEFT JOIN silver_business AS business USING (business_id)
LEFT JOIN silver_user USING (user_id)
