SELECT business_id, checkin_ts::DATE AS checkin_date, count(*) AS checkins
FROM silver_checkin_event JOIN silver_business USING (business_id)
WHERE checkin_ts IS NOT NULL
GROUP BY ALL
