WITH terms AS (SELECT *, lower(business_term) AS term FROM data_dictionary WHERE business_term IS NOT NULL)
SELECT 'enough_terms' AS check_name, count(*) AS observed, observed >= 20 AS passed FROM terms
UNION ALL SELECT 'without_owner', count(*) - count(data_owner) AS observed, observed = 0 FROM terms
UNION ALL SELECT 'repeated_terms', count(*) - count(DISTINCT business_term) AS observed, observed = 0 FROM terms
UNION ALL SELECT 'domains', count(*), count(*) >= 4 FROM (SELECT DISTINCT data_domain FROM terms)
UNION ALL SELECT 'with_relations', count(related_terms), count(related_terms) >= 0.8 * count(*) FROM terms
UNION ALL SELECT 'required_terms', count(*) FILTER (regexp_matches(term, 'review|checkin|duplicate')),
    (bool_or(term LIKE '%review%') AND bool_or(term LIKE '%checkin%') AND bool_or(term LIKE '%duplicate%')) IS TRUE
FROM terms
