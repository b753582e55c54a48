SELECT state_code,
    count(*) AS reviews_evaluated,
    count(*) FILTER (signal_count > 0) AS reviews_with_signal,
    count(*) FILTER (requires_investigation) AS reviews_for_investigation,
    (20000 * reviews_with_signal + count(*)) // nullif(2 * count(*), 0) / 100 AS signal_rate_pct,
    (20000 * reviews_for_investigation + count(*)) // nullif(2 * count(*), 0) / 100 AS investigation_rate_pct
FROM gold_review_risk
GROUP BY state_code
