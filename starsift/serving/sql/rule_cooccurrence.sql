WITH fired AS (
    SELECT review_id, rule_id, count(*) OVER (PARTITION BY rule_id) AS total
    FROM rule_results WHERE evaluation_result = 'SIGNAL'
)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS reviews,
    (20000 * reviews + a.total) // nullif(2 * a.total, 0) / 100 AS pct_of_a,
    (20000 * reviews + b.total) // nullif(2 * b.total, 0) / 100 AS pct_of_b,
    (20000 * reviews + (a.total + b.total - reviews)) // (2 * (a.total + b.total - reviews)) / 10000 AS jaccard
FROM fired AS a JOIN fired AS b ON a.review_id = b.review_id AND a.rule_id <= b.rule_id
GROUP BY a.rule_id, b.rule_id, a.total, b.total
