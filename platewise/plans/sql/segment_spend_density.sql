WITH histories AS (
    SELECT count(*) AS frequency, coalesce(sum(order_value), 0) AS monetary
    FROM food_orders
    LEFT JOIN deliveries USING (order_id)
    JOIN customers USING (customer_id)
    WHERE order_status = 'Delivered'
    GROUP BY customer_id
)
SELECT CASE WHEN frequency >= 10 AND monetary >= 3000 THEN 'High Value'
            WHEN frequency >= 5 AND monetary >= 1500 THEN 'Regular'
            WHEN frequency >= 2 THEN 'Occasional'
            ELSE 'At Risk' END AS segment,
       frequency,
       (floor(monetary / 500) * 500)::BIGINT AS from_spend,
       count(*) AS customer_count
FROM histories
GROUP BY ALL
