-- The free-text grain is left out. The stored run dimension also has the run that is being published.
SELECT product,
    CASE split_part(product, '_', 1) WHEN 'dim' THEN 'dimension' WHEN 'fact' THEN 'fact' WHEN 'kpi' THEN 'kpi'
        WHEN 'gold' THEN 'analytical_product' ELSE 'operational_product' END AS product_type,
    if(product IN ('dim_user', 'gold_review_risk', 'investigation_queue'), 'restricted', 'internal') AS classification,
    product IN ('gold_review_risk', 'investigation_queue') AS human_review_required,
    row_count
FROM (VALUES
    ('dim_business', (SELECT count(*) FROM dim_business)),
    ('dim_user', (SELECT count(*) FROM dim_user)),
    ('dim_rule', (SELECT count(*) FROM dim_rule)),
    ('dim_evaluation_run', (SELECT count(*) + 1 FROM dim_evaluation_run)),
    ('fact_review_evaluation', (SELECT count(*) FROM fact_review_evaluation)),
    ('gold_review_risk', (SELECT count(*) FROM gold_review_risk)),
    ('investigation_queue', (SELECT count(*) FROM investigation_queue)),
    ('kpi_overview', (SELECT count(*) FROM kpi_overview)),
    ('kpi_business', (SELECT count(*) FROM kpi_business)),
    ('kpi_daily', (SELECT count(*) FROM kpi_daily)),
    ('kpi_rule', (SELECT count(*) FROM kpi_rule))
) AS products(product, row_count)
