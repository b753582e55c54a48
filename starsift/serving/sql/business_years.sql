SELECT business_id, year(review_date)::INT AS review_year,
    count(*) AS reviews_evaluated,
    count(*) FILTER (signal_count > 0) AS reviews_with_signal,
    count(*) FILTER (requires_investigation) AS reviews_for_investigation,
    (20000 * reviews_with_signal + count(*)) // nullif(2 * count(*), 0) / 100 AS signal_rate_pct
FROM gold_review_risk
GROUP BY business_id, review_year
