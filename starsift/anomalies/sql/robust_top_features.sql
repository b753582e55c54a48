WITH prepared AS (
    SELECT review_id, entry[1] AS precedence, entry[2] AS feature,
        if(entry[4], ln(1 + if(entry[3] < 0, 0, entry[3])), entry[3]) AS x
    FROM (SELECT review_id, unnest([
        (1, 'user_reviews_30m', user_reviews_30m::DOUBLE, true),
        (2, 'user_reviews_1h', user_reviews_1h::DOUBLE, true),
        (3, 'user_reviews_24h', user_reviews_24h::DOUBLE, true),
        (4, 'rating_deviation', rating_deviation::DOUBLE, false),
        (5, 'text_length', text_length::DOUBLE, true),
        (6, 'text_repeat_count', text_repeat_count::DOUBLE, true),
        (7, 'account_age_days', account_age_days::DOUBLE, true),
        (8, 'user_review_count', user_review_count::DOUBLE, true),
        (9, 'user_business_review_count', user_business_review_count::DOUBLE, true),
        (10, 'user_business_concentration', user_business_concentration::DOUBLE, false),
        (11, 'business_spike_ratio', business_spike_ratio::DOUBLE, false),
        (12, 'business_day_zscore', business_day_zscore::DOUBLE, false),
        (13, 'review_hour', review_hour::DOUBLE, false)
    ]) AS entry FROM review_features)
),
filled AS (SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY feature), 0) AS x) FROM prepared),
spreads AS (
    SELECT feature, median(x) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS width
    FROM filled GROUP BY feature
)
SELECT review_id, list(feature ORDER BY round(distance, 6) DESC, precedence)[1:3] AS top_features,
    max(distance) AS top_distance
FROM (SELECT *, if(width > 1e-12, abs(x - middle) / width, 0) AS distance FROM filled JOIN spreads USING (feature))
GROUP BY review_id
