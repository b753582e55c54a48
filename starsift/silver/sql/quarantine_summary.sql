SELECT quarantine_reason, reviews, (20000 * reviews + delivered) // nullif(2 * delivered, 0) / 100 AS pct_of_delivered
FROM (
    SELECT quarantine_reason, count(*) AS reviews, (SELECT count(*) FROM raw_reviews) AS delivered
    FROM silver_review_quarantine GROUP BY quarantine_reason
)
