SELECT customer_id, customer_name, city, loyalty_tier,
       max(order_date) AS last_order_date,
       (DATE '2025-01-01' - max(order_date))::INT AS days_since_last_order
FROM food_orders
JOIN customers USING (customer_id)
WHERE order_status = 'Delivered'
GROUP BY ALL
HAVING days_since_last_order > 60
ORDER BY days_since_last_order DESC, customer_id
