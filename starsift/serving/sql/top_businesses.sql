SELECT business_id, business_name,
    if(by_investigations <= 50, by_investigations, NULL)::INT AS investigation_rank,
    if(by_rate <= 50 AND reviews_evaluated >= 50, by_rate, NULL)::INT AS rate_rank,
    reviews_evaluated, reviews_with_signal, reviews_for_investigation, signal_rate_pct, avg_weighted_risk_score
FROM (
    SELECT *,
        row_number() OVER (ORDER BY reviews_for_investigation DESC, avg_weighted_risk_score DESC, business_id)
            AS by_investigations,
        row_number() OVER (ORDER BY reviews_evaluated < 50, signal_rate_pct DESC, reviews_with_signal DESC, business_id)
            AS by_rate
    FROM kpi_business
)
WHERE investigation_rank IS NOT NULL OR rate_rank IS NOT NULL
