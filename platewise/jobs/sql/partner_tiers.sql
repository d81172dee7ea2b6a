SELECT partner_id, partner_name, experience_years, vehicle_type,
       count(*) AS delivery_count,
       avg(delivery_time_minutes) AS avg_time,
       avg(distance_km) AS avg_distance,
       coalesce(sum(distance_km), 0)::DECIMAL(20, 2) AS total_distance,
       sum(delivery_rating * 10) / (10 * count(delivery_rating)) AS avg_rating,
       (round_even(60000 * count(delivery_time_minutes)
                   / nullif(sum(delivery_time_minutes * 10), 0), 0) / 100
       )::DECIMAL(20, 2) AS del_per_hour,
       CASE WHEN sum(delivery_rating) <= 0 THEN NULL
            WHEN sum(delivery_rating) <= 3.0 * count(delivery_rating) THEN 'Poor'
            WHEN sum(delivery_rating) <= 3.7 * count(delivery_rating) THEN 'Average'
            WHEN sum(delivery_rating) <= 4.3 * count(delivery_rating) THEN 'Good'
            WHEN sum(delivery_rating) <= 5.0 * count(delivery_rating) THEN 'Excellent' END AS tier
FROM deliveries
JOIN delivery_partners USING (partner_id)
WHERE partner_name IS NOT NULL AND experience_years IS NOT NULL AND vehicle_type IS NOT NULL
GROUP BY ALL
ORDER BY avg_rating DESC NULLS LAST, partner_id
