SELECT review_date,
    coalesce(reviews_evaluated, 0) AS reviews_evaluated,
    coalesce(reviews_with_signal, 0) AS reviews_with_signal,
    coalesce(reviews_for_investigation, 0) AS reviews_for_investigation,
    coalesce(priority_p1, 0) AS priority_p1,
    coalesce(priority_p2, 0) AS priority_p2,
    signal_rate_pct, investigation_rate_pct, avg_weighted_risk_score
FROM (SELECT (SELECT max(review_date) FROM kpi_daily) - range::INT AS review_date FROM range(90))
LEFT JOIN kpi_daily USING (review_date)
WHERE review_date IS NOT NULL
