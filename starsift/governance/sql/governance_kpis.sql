SELECT count(*) AS entries,
    (2000 * count(business_description) + entries) // nullif(2 * entries, 0) / 10 AS described_pct,
    entries - count(data_owner) AS without_owner,
    entries - count(sensitivity) AS without_sensitivity,
    entries - count(retention_policy) AS without_retention,
    without_owner + without_sensitivity + without_retention = 0 AS is_complete,
    count(DISTINCT data_domain) FILTER (data_owner IS NOT NULL) AS owned_domains,
    count(DISTINCT business_term) AS glossary_terms
FROM data_dictionary
