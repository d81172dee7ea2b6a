SELECT partner_id, partner_name, city, vehicle_type, experience_years,
       count(*) AS total_deliveries,
       (round(sum(delivery_time_minutes * 10) / count(delivery_time_minutes)) / 10)::DECIMAL(5, 1)
           AS avg_delivery_time_mins,
       (round(sum(distance_km * 100) / (10 * count(distance_km))) / 10)::DECIMAL(5, 1)
           AS avg_distance_km,
       round(sum(distance_km), 1)::DECIMAL(20, 1) AS total_distance_km,
       (round(sum(delivery_rating * 100) / count(delivery_rating)) / 100)::DECIMAL(4, 2)
           AS avg_rating,
       (round(sum(delivery_time_minutes * 10000) * count(distance_km)
              / nullif(sum(distance_km * 100) * count(delivery_time_minutes), 0)) / 100
       )::DECIMAL(20, 2) AS mins_per_km
FROM deliveries
JOIN delivery_partners USING (partner_id)
GROUP BY ALL
ORDER BY mins_per_km NULLS FIRST, partner_id
