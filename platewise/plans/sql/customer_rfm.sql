SELECT customer_id, customer_name, city,
       (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
       count(*) AS frequency,
       sum(order_value)::DECIMAL(20, 2) AS monetary,
       max(order_date) AS last_order_date
FROM food_orders
JOIN customers USING (customer_id)
WHERE order_status = 'Delivered'
GROUP BY customer_id, customer_name, city
ORDER BY monetary DESC NULLS LAST, customer_id
