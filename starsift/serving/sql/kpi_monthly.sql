SELECT strftime(review_date, '%Y-%m') AS review_month,
    count(*) AS reviews_evaluated,
    count(*) FILTER (signal_count > 0) AS reviews_with_signal,
    count(*) FILTER (requires_investigation) AS reviews_for_investigation,
    count(*) FILTER (investigation_priority = 'P1') AS priority_p1,
    (20000 * reviews_with_signal + count(*)) // nullif(2 * count(*), 0) / 100 AS signal_rate_pct,
    (20000 * reviews_for_investigation + count(*)) // nullif(2 * count(*), 0) / 100 AS investigation_rate_pct,
    (2 * sum(round(day_score * 1e4)::BIGINT) + count(day_score))
        // nullif(2 * count(day_score), 0) / 10000 AS avg_weighted_risk_score,
    row_number() OVER (ORDER BY review_month DESC)::INT AS recency_rank
FROM gold_review_risk JOIN (SELECT review_date, avg_weighted_risk_score AS day_score FROM kpi_daily) USING (review_date)
GROUP BY review_month
