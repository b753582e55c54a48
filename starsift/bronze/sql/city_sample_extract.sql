WITH kept_businesses AS (SELECT business_id FROM raw_businesses WHERE lower(trim(city, ' ')) = 'port veldrana'),
kept_reviews AS (
    SELECT * FROM raw_reviews WHERE business_id IN (FROM kept_businesses)
    ORDER BY ingested_at, review_id NULLS FIRST, user_id NULLS FIRST, business_id LIMIT 400000
),
authors AS (
    SELECT user_id FROM kept_reviews WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY sha256('42' || user_id) LIMIT 150000
)
SELECT 'business' AS entity, business_id, NULL::TEXT AS user_id, NULL::TEXT AS review_id FROM kept_businesses
UNION ALL SELECT 'review', business_id, user_id, review_id FROM kept_reviews
UNION ALL SELECT 'tip', business_id, user_id, NULL FROM raw_tips WHERE business_id IN (FROM kept_businesses)
UNION ALL SELECT 'checkin', business_id, NULL, NULL FROM raw_checkins WHERE business_id IN (FROM kept_businesses)
UNION ALL SELECT 'user', NULL, user_id, NULL FROM raw_users WHERE user_id IN (FROM authors)
