SELECT (round(sum(delivery_time_minutes * 10) / count(delivery_time_minutes)) / 10)::DECIMAL(5, 1)
           AS avg_delivery_time_mins
FROM food_orders
JOIN deliveries USING (order_id)
WHERE order_status = 'Delivered'
