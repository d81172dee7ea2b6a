SELECT customer_id,
       ((SELECT max(order_date) FROM food_orders WHERE order_status = 'Delivered')
           + 1 - max(order_date))::INT AS recency,
       count(*) AS frequency,
       coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS monetary,
       CASE WHEN frequency >= 10 AND monetary >= 3000 THEN 'High Value'
            WHEN frequency >= 5 AND monetary >= 1500 THEN 'Regular'
            WHEN frequency >= 2 THEN 'Occasional'
            ELSE 'At Risk' END AS segment,
       customer_name, city
FROM food_orders
LEFT JOIN deliveries USING (order_id)
JOIN customers USING (customer_id)
WHERE order_status = 'Delivered'
GROUP BY customer_id, customer_name, city
