SELECT business_id, date_trunc('month', review_ts)::DATE AS month_start, business_name, city, count(*) AS reviews,
    (2 * sum(round(review.stars * 1e10)::BIGINT) + 100000000 * count(review.stars))
        // nullif(2 * 100000000 * count(review.stars), 0) / 100 AS avg_stars,
    count(DISTINCT user_id) AS distinct_users
FROM silver_review AS review JOIN silver_business USING (business_id)
GROUP BY ALL
