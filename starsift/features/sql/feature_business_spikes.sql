SELECT *,
    avg(business_reviews_day) OVER (PARTITION BY business_id) AS business_avg_daily_reviews,
    stddev_pop(business_reviews_day) OVER (PARTITION BY business_id) AS business_std_daily_reviews,
    business_reviews_day / business_avg_daily_reviews AS business_spike_ratio,
    (business_reviews_day - business_avg_daily_reviews) / nullif(business_std_daily_reviews, 0) AS business_day_zscore
FROM (
    SELECT business_id, review_ts::DATE AS review_date, count(*) AS business_reviews_day FROM silver_review GROUP BY ALL
)
