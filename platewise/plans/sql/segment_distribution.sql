WITH segments AS (
    SELECT CASE WHEN count(*) >= 10 AND sum(order_value) >= 3000 THEN 'High Value'
                WHEN count(*) >= 5 AND sum(order_value) >= 1500 THEN 'Regular'
                WHEN count(*) >= 2 THEN 'Occasional'
                ELSE 'At Risk' END AS segment
    FROM food_orders
    LEFT JOIN deliveries USING (order_id)
    JOIN customers USING (customer_id)
    WHERE order_status = 'Delivered'
    GROUP BY customer_id
)
SELECT segment,
       count(*) AS customer_count,
       (round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10)::DECIMAL(4, 1) AS share_pct
FROM segments
GROUP BY segment
ORDER BY customer_count DESC, segment
