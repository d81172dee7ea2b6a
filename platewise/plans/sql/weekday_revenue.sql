SELECT dayname(order_date) AS day_of_week,
       count(*) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_revenue
FROM food_orders
WHERE order_status = 'Delivered'
GROUP BY day_of_week
ORDER BY min(dayofweek(order_date)) NULLS FIRST
