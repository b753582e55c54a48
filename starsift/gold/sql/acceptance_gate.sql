WITH due AS (SELECT review_id FROM risk_consolidation WHERE requires_investigation)
SELECT *, actual = expected AS passed, bool_and(actual = expected) OVER () AS run_accepted
FROM (VALUES
    ('silver_grain', (SELECT count(DISTINCT review_id) FROM silver_review), (SELECT count(*) FROM silver_review)),
    ('feature_rows', (SELECT count(*) FROM review_features), (SELECT count(*) FROM silver_review)),
    ('risk_rows', (SELECT count(*) FROM risk_consolidation), (SELECT count(*) FROM silver_review)),
    ('gold_risk_rows', (SELECT count(*) FROM gold_review_risk), (SELECT count(*) FROM silver_review)),
    ('evaluation_rows', (SELECT count(*) FROM rule_results),
        (SELECT count(*) FROM silver_review) * (SELECT count(*) FROM active_signal_rules)),
    ('evaluation_grain', (SELECT count(DISTINCT (review_id, rule_version_id)) FROM rule_results),
        (SELECT count(*) FROM rule_results)),
    ('unknown_versions', (SELECT count(DISTINCT rule_version_id)
        FROM rule_results ANTI JOIN signal_rule_versions USING (rule_version_id)), 0),
    ('fact_rows', (SELECT count(*) FROM fact_review_evaluation), (SELECT count(*) FROM rule_results)),
    ('queue_rows', (SELECT count(*) FROM investigation_queue), (SELECT count(*) FROM due)),
    ('queue_mismatches', (SELECT count(*) FROM due FULL JOIN investigation_queue AS queue USING (review_id)
        WHERE due.review_id IS NULL OR queue.review_id IS NULL), 0),
    ('overview_reviews', (SELECT reviews_evaluated FROM kpi_overview), (SELECT count(*) FROM risk_consolidation)),
    ('overview_investigations', (SELECT reviews_for_investigation FROM kpi_overview),
        (SELECT count(*) FROM investigation_queue)),
    ('null_priorities', (SELECT count(*) FROM gold_review_risk WHERE investigation_priority IS NULL), 0),
    ('empty_products', (SELECT count(*) FROM gold_manifest WHERE row_count = 0), 0)
) AS checks(check_name, actual, expected)
