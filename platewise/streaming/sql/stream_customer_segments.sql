SELECT customer_id,
       count(*) AS frequency,
       coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS monetary,
       max(order_date) AS last_order_date,
       CASE WHEN frequency >= 10 AND monetary >= 3000 THEN 'High Value'
            WHEN frequency >= 5 AND monetary >= 1500 THEN 'Regular'
            WHEN frequency >= 2 THEN 'Occasional'
            ELSE 'At Risk' END AS segment
FROM (SELECT DISTINCT * FROM food_orders)
WHERE order_status = 'Delivered' AND customer_id IS NOT NULL
GROUP BY customer_id
