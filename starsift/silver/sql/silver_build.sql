SELECT * FROM (VALUES
    ('silver_business', 'raw_businesses',
        (SELECT count(*) FROM raw_businesses), (SELECT count(*) FROM silver_business)),
    ('silver_user', 'raw_users',
        (SELECT count(*) FROM raw_users), (SELECT count(*) FROM silver_user)),
    ('silver_review', 'raw_reviews',
        (SELECT count(*) FROM raw_reviews), (SELECT count(*) FROM silver_review)),
    ('silver_review_quarantine', 'raw_reviews',
        (SELECT count(*) FROM raw_reviews), (SELECT count(*) FROM silver_review_quarantine)),
    ('silver_tip', 'raw_tips',
        (SELECT count(*) FROM raw_tips), (SELECT count(*) FROM silver_tip)),
    ('silver_checkin_event', 'raw_checkins',
        (SELECT count(*) FROM raw_checkins), (SELECT count(*) FROM silver_checkin_event))
) AS built(table_name, source_table, source_rows, row_count)
