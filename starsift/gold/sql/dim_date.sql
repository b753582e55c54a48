SELECT day::DATE AS calendar_date, year(day)::INT AS calendar_year, quarter(day)::INT AS calendar_quarter,
    month(day)::INT AS calendar_month, day(day)::INT AS day_of_month, (dayofweek(day) + 1)::INT AS day_of_week
FROM (
    SELECT unnest(generate_series(min(review_ts)::DATE, max(review_ts)::DATE, INTERVAL 1 DAY)) AS day FROM silver_review
)
