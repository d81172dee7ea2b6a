SELECT city,
       coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS revenue,
       revenue / 100000 AS revenue_lakhs
FROM (SELECT DISTINCT * FROM food_orders)
LEFT JOIN (SELECT DISTINCT * FROM deliveries) USING (order_id)
JOIN customers USING (customer_id)
WHERE order_status = 'Delivered' AND city IS NOT NULL
GROUP BY city
ORDER BY revenue, city
