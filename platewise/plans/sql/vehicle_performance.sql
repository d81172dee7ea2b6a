SELECT vehicle_type,
       count(*) AS total_deliveries,
       (round(sum(delivery_time_minutes * 10) / count(delivery_time_minutes)) / 10)::DECIMAL(5, 1)
           AS avg_delivery_time_mins,
       (round(sum(distance_km * 100) / (10 * count(distance_km))) / 10)::DECIMAL(5, 1)
           AS avg_distance_km,
       (round(sum(delivery_rating * 100) / count(delivery_rating)) / 100)::DECIMAL(4, 2)
           AS avg_rating
FROM deliveries
JOIN delivery_partners USING (partner_id)
GROUP BY vehicle_type
