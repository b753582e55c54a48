SELECT metric,
    row_number() OVER (
        PARTITION BY metric ORDER BY metric LIKE '%pct' AND reviews_evaluated < 50, metric_value DESC, business_id
    )::INT AS metric_rank,
    business_id, business_name, reviews_evaluated, metric_value
FROM kpi_business UNPIVOT (
    metric_value FOR metric
    IN (reviews_for_investigation, signal_rate_pct, investigation_rate_pct, avg_weighted_risk_score)
)
QUALIFY metric_rank <= 15
