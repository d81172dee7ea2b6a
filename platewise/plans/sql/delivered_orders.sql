WITH distinct_deliveries AS (SELECT DISTINCT * FROM deliveries),
clean_deliveries AS (
    SELECT * REPLACE (coalesce(
        delivery_time_minutes,
        (SELECT median(delivery_time_minutes::DOUBLE)::DECIMAL(6, 2) FROM distinct_deliveries)
    )::DECIMAL(6, 2) AS delivery_time_minutes)
    FROM distinct_deliveries
)
SELECT o.*,
       CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN left(order_time, 2)::INT END AS order_hour,
       strftime(order_date, '%Y-%m') AS order_month,
       month(order_date)::INT AS month_number,
       dayname(order_date) AS day_of_week,
       delivery_id, delivery_time_minutes, delivery_rating, distance_km
FROM (SELECT DISTINCT * FROM food_orders) o
LEFT JOIN clean_deliveries USING (order_id)
WHERE order_status = 'Delivered'
