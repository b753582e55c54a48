SELECT review_date,
    count(*) AS reviews_evaluated,
    count(*) FILTER (signal_count > 0) AS reviews_with_signal,
    count(*) FILTER (requires_investigation) AS reviews_for_investigation,
    count(*) FILTER (investigation_priority = 'P1') AS priority_p1,
    count(*) FILTER (investigation_priority = 'P2') AS priority_p2,
    count(*) FILTER (investigation_priority = 'P3') AS priority_p3,
    (2 * sum(round(weighted_risk_score * 1e4)::BIGINT) + count(weighted_risk_score))
        // nullif(2 * count(weighted_risk_score), 0) / 10000 AS avg_weighted_risk_score,
    (20000 * reviews_with_signal + count(*)) // nullif(2 * count(*), 0) / 100 AS signal_rate_pct,
    (20000 * reviews_for_investigation + count(*)) // nullif(2 * count(*), 0) / 100 AS investigation_rate_pct
FROM gold_review_risk
GROUP BY review_date
