SELECT business_id, years[1] AS latest_year, years[2] AS previous_year,
    rates[1] AS latest_rate_pct, rates[2] AS previous_rate_pct, round(rates[1] - rates[2], 2) AS change_points
FROM (
    SELECT business_id, list(review_year ORDER BY review_year DESC) AS years,
        list(signal_rate_pct ORDER BY review_year DESC) AS rates
    FROM business_years
    WHERE reviews_evaluated >= 10
        AND review_year != (SELECT if(month(max(review_date)) = 12, -1, year(max(review_date))) FROM gold_review_risk)
    GROUP BY business_id HAVING count(*) >= 2
)
