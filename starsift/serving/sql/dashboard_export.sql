SELECT product, records > 0 AS is_written, records, coalesce(list_sort(json_keys(example)), []) AS field_names
FROM (
    SELECT 'kpi_overview', count(*), first(to_json(t)) FROM kpi_overview AS t
    UNION ALL SELECT 'kpi_monthly', count(*), first(to_json(t)) FROM kpi_monthly AS t
    UNION ALL SELECT 'kpi_last_90_days', count(*), first(to_json(t)) FROM kpi_last_90_days AS t
    UNION ALL SELECT 'kpi_rule', count(*), first(to_json(t)) FROM kpi_rule AS t
    UNION ALL SELECT 'top_businesses', count(*), first(to_json(t)) FROM top_businesses AS t
    UNION ALL SELECT 'business_year_trend', count(*), first(to_json(t)) FROM business_year_trend AS t
    UNION ALL SELECT 'rule_cooccurrence', count(*), first(to_json(t)) FROM rule_cooccurrence AS t
    UNION ALL SELECT 'rule_combinations', count(*), first(to_json(t)) FROM rule_combinations AS t
    UNION ALL SELECT 'public_queue', count(*), first(to_json(t)) FROM public_queue AS t
    UNION ALL SELECT 'dq_open_findings', count(*), first(to_json(t)) FROM dq_open_findings AS t
    UNION ALL SELECT 'component_versions', count(*), first(to_json(t)) FROM component_versions AS t
) AS exported(product, records, example)
