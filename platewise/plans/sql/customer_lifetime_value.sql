SELECT customer_id, customer_name, city, loyalty_tier,
       count(*) AS order_count,
       sum(order_value)::DECIMAL(20, 2) AS total_spent,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (last_order_date - first_order_date)::INT AS active_days,
       CASE WHEN order_count >= 10 AND total_spent >= 3000 THEN 'High Value'
            WHEN order_count >= 5 AND total_spent >= 1500 THEN 'Regular'
            WHEN order_count >= 2 THEN 'Occasional'
            ELSE 'At Risk' END AS customer_segment
FROM food_orders
JOIN customers USING (customer_id)
WHERE order_status = 'Delivered'
GROUP BY customer_id, customer_name, city, loyalty_tier
ORDER BY total_spent DESC NULLS LAST, customer_id
