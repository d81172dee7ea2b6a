WITH distinct_deliveries AS (SELECT DISTINCT * FROM deliveries),
clean_deliveries AS (
    SELECT * REPLACE (coalesce(
        delivery_time_minutes,
        (SELECT median(delivery_time_minutes::DOUBLE)::DECIMAL(6, 2) FROM distinct_deliveries)
    )::DECIMAL(6, 2) AS delivery_time_minutes)
    FROM distinct_deliveries
)
SELECT partner_id, partner_name, experience_years,
       count(*) AS total_deliveries,
       avg(delivery_time_minutes) AS avg_delivery_time,
       avg(delivery_rating) AS avg_rating
FROM clean_deliveries
JOIN delivery_partners USING (partner_id)
WHERE partner_name IS NOT NULL AND experience_years IS NOT NULL
GROUP BY ALL
