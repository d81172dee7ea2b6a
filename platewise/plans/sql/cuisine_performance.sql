SELECT cuisine,
       count(*) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_revenue,
       (round(sum(order_value * 100) / count(order_value)) / 100)::DECIMAL(10, 2)
           AS avg_order_value
FROM food_orders
JOIN restaurants USING (restaurant_id)
WHERE order_status = 'Delivered'
GROUP BY cuisine
ORDER BY total_orders DESC, cuisine NULLS FIRST
