SELECT month_start, count(*) AS businesses, sum(reviews)::BIGINT AS reviews,
    (2 * sum(round(avg_stars * 1e2)::BIGINT) + count(avg_stars))
        // nullif(2 * count(avg_stars), 0) / 100 AS avg_business_stars
FROM kpi_business_month
GROUP BY month_start
