SELECT customer_id, customer_name, city, loyalty_tier,
       count(*) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_spent,
       (round(sum(order_value * 100) / count(order_value)) / 100)::DECIMAL(10, 2)
           AS avg_order_value
FROM food_orders
JOIN customers USING (customer_id)
WHERE order_status = 'Delivered'
GROUP BY ALL
ORDER BY total_orders DESC, customer_id
LIMIT 10
