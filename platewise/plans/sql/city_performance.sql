SELECT city,
       count(*) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_revenue,
       (round(sum(order_value * 100) / count(order_value)) / 100)::DECIMAL(10, 2)
           AS avg_order_value,
       (round(sum(delivery_time_minutes * 10) / count(delivery_time_minutes)) / 10)::DECIMAL(5, 1)
           AS avg_delivery_time_mins
FROM food_orders
JOIN customers USING (customer_id)
JOIN deliveries USING (order_id)
WHERE order_status = 'Delivered'
GROUP BY city
ORDER BY total_revenue DESC NULLS LAST, city NULLS FIRST
