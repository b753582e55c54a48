SELECT review_id, evaluation_run_id, user_id, business_id,
    count(*) AS rule_count,
    count(*) FILTER (evaluation_result = 'SIGNAL')::INT AS signal_count,
    count(*) FILTER (evaluation_result = 'NO_SIGNAL')::INT AS no_signal_count,
    count(*) FILTER (evaluation_result = 'NOT_EVALUABLE')::INT AS not_evaluable_count,
    coalesce(list(rule_id ORDER BY rule_id) FILTER (evaluation_result = 'SIGNAL'), []) AS signal_rules,
    coalesce(list(rule_version_id ORDER BY rule_version_id) FILTER (evaluation_result = 'SIGNAL'), [])
        AS signal_rule_versions,
    coalesce(list(rule_id ORDER BY rule_id) FILTER (evaluation_result = 'NOT_EVALUABLE'), []) AS not_evaluable_rules,
    round(sum(risk_score::DECIMAL(18, 12)), 4)::DOUBLE AS weighted_risk_score,
    (20000 * (signal_count + no_signal_count) + rule_count) // nullif(2 * rule_count, 0) / 100
        AS evaluation_coverage_pct,
    not_evaluable_count > 0 AS has_incomplete_evaluation,
    CASE WHEN weighted_risk_score >= 0.60 THEN 'HIGH' WHEN weighted_risk_score >= 0.35 THEN 'MEDIUM'
         WHEN weighted_risk_score >= 0.15 THEN 'LOW' ELSE 'NONE' END AS signal_level,
    signal_count >= 2 OR weighted_risk_score >= 0.35 AS requires_investigation,
    CASE WHEN signal_count >= 3 OR weighted_risk_score >= 0.60 THEN 'P1' WHEN requires_investigation THEN 'P2'
         WHEN signal_count > 0 THEN 'P3' ELSE 'NONE' END AS investigation_priority,
    CASE WHEN requires_investigation THEN 'POTENTIALLY_SUSPICIOUS'
         WHEN signal_count > 0 THEN 'SIGNAL_DETECTED' ELSE 'NO_RELEVANT_SIGNAL' END AS risk_classification
FROM rule_results JOIN silver_review USING (review_id)
GROUP BY review_id, evaluation_run_id, user_id, business_id
