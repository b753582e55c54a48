SELECT search_no, review_id,
    row_number() OVER (PARTITION BY search_no ORDER BY weighted_risk_score DESC, signal_count DESC, review_id)::INT
        AS result_rank,
    business_name, signal_rules_csv, signal_count, weighted_risk_score,
    count(*) OVER (PARTITION BY search_no) AS total_matches
FROM investigation_queue
JOIN (VALUES (1, 'P2', 'café'), (2, NULL, 'r001')) AS searches(search_no, priority, wanted)
    ON investigation_priority = coalesce(priority, investigation_priority)
    AND (contains(lower(business_name), wanted) OR contains(lower(signal_rules_csv), wanted)
        OR contains(lower(review_id), wanted))
QUALIFY result_rank <= 50
