SELECT * FROM (
    SELECT count(*) AS reviews, count(*) FILTER (user_in_sample) AS reviews_with_profile,
        (20000 * reviews_with_profile + reviews) // nullif(2 * reviews, 0) / 100 AS profile_coverage_pct,
        count(*) FILTER (possible_logical_duplicate) AS possible_duplicates
    FROM silver_review
) POSITIONAL JOIN (
    SELECT count(*) AS checkin_events, count(DISTINCT business_id) AS checkin_businesses,
        min(checkin_ts) AS first_checkin, max(checkin_ts) AS last_checkin
    FROM silver_checkin_event
)
