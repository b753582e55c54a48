SELECT sample_name, sample_rank::INT AS sample_rank, review_id, rule_id, signal_count, weighted_risk_score
FROM (
    SELECT 'bursts', review_id, NULL, row_number() OVER (ORDER BY user_reviews_30m DESC, review_id) FROM review_features
    UNION ALL
    SELECT 'signals', review_id, rule_id, row_number() OVER (ORDER BY rule_id, review_id)
    FROM rule_results WHERE evaluation_result = 'SIGNAL'
    UNION ALL
    SELECT 'candidates', review_id, NULL,
        row_number() OVER (ORDER BY investigation_priority, weighted_risk_score DESC, signal_count DESC, review_id)
    FROM risk_consolidation WHERE requires_investigation
    UNION ALL
    SELECT 'multi_signal', review_id, NULL,
        row_number() OVER (ORDER BY signal_count DESC, weighted_risk_score DESC, review_id)
    FROM risk_consolidation WHERE signal_count >= 2
) AS lists(sample_name, review_id, rule_id, sample_rank)
JOIN risk_consolidation USING (review_id)
WHERE sample_rank <= 100
