SELECT array_to_string(signal_rules, ' + ') AS combination,
    row_number() OVER (ORDER BY count(*) DESC, combination)::INT AS combination_rank,
    len(signal_rules)::INT AS rule_count, count(*) AS reviews,
    count(*) FILTER (requires_investigation) AS reviews_for_investigation
FROM risk_consolidation
WHERE signal_count > 0
GROUP BY signal_rules
QUALIFY combination_rank <= 15
