SELECT review_id, user_id, review_ts,
    count(*) OVER (author RANGE INTERVAL 1800 SECONDS PRECEDING) AS user_reviews_30m,
    count(*) OVER (author RANGE INTERVAL 3600 SECONDS PRECEDING) AS user_reviews_1h,
    count(*) OVER (author RANGE INTERVAL 86400 SECONDS PRECEDING) AS user_reviews_24h
FROM silver_review
WINDOW author AS (PARTITION BY user_id ORDER BY review_ts)
