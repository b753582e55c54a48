SELECT business_id, review_year,
    coalesce(own.reviews_evaluated, 0) AS reviews_evaluated,
    coalesce(own.reviews_with_signal, 0) AS reviews_with_signal,
    coalesce(own.reviews_for_investigation, 0) AS reviews_for_investigation,
    own.signal_rate_pct, platform.signal_rate_pct AS platform_rate_pct,
    review_year >= min(own.review_year) OVER (PARTITION BY business_id) AS has_started
FROM (
    SELECT business_id,
        unnest((SELECT generate_series(min(review_year), max(review_year)) FROM kpi_yearly))::INT AS review_year
    FROM top_businesses
)
LEFT JOIN business_years AS own USING (business_id, review_year)
LEFT JOIN kpi_yearly AS platform USING (review_year)
