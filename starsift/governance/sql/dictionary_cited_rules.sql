SELECT cited_rule_id, count(*) AS entries, cited_rule_id NOT IN (SELECT rule_id FROM dq_rules) AS is_orphan
FROM (
    SELECT unnest(list_distinct(regexp_extract_all(quality_rules, 'DQ-([A-Z]{2}-)?\d{3}'))) AS cited_rule_id
    FROM data_dictionary
)
GROUP BY cited_rule_id
