WITH planned AS (
    SELECT delivery_id, delivery_time_minutes AS actual_minutes,
           CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN left(order_time, 2)::INT END AS order_hour,
           if(vehicle_type = 'Bike', 25, 28) + 0.3 * experience_years AS speed,
           if(order_hour IN (12, 13, 14, 19, 20, 21, 22), 1.30, 1.05) * if(is_rainy, 1.10, 1)
               AS traffic,
           CASE WHEN speed > 0 AND order_hour IS NOT NULL
                THEN 1.05 * avg_prep_time_minutes + 60 * distance_km / speed * traffic + 2.5
           END AS unlimited
    FROM (SELECT DISTINCT * FROM deliveries)
    LEFT JOIN (SELECT DISTINCT * FROM food_orders) USING (order_id)
    LEFT JOIN restaurants USING (restaurant_id)
    LEFT JOIN delivery_partners USING (partner_id)
    LEFT JOIN calendar_days ON calendar_date = order_date
)
SELECT delivery_id, actual_minutes,
       CASE WHEN unlimited IS NOT NULL THEN least(greatest(unlimited, 10), 90) END
           AS estimated_minutes,
       actual_minutes - estimated_minutes AS miss_minutes
FROM planned
