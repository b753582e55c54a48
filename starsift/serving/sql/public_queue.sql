SELECT review_id,
    row_number() OVER (ORDER BY weighted_risk_score DESC, signal_count DESC, review_id)::INT AS queue_rank,
    'u_' || left(sha256(user_id), 10) AS user_hash, business_name, city, review_date, stars,
    left(review_text, 200) AS text_preview, signal_count, signal_rules_csv, weighted_risk_score, investigation_priority
FROM investigation_queue
QUALIFY queue_rank <= 200
