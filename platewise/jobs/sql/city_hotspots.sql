WITH sales AS (
    SELECT city,
           count(*) AS total_orders,
           coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_revenue,
           avg(order_value) AS avg_order_value
    FROM food_orders
    LEFT JOIN deliveries USING (order_id)
    JOIN customers USING (customer_id)
    WHERE order_status = 'Delivered'
    GROUP BY city
),
times AS (
    SELECT city, avg(delivery_time_minutes) AS avg_del_time
    FROM food_orders
    JOIN deliveries USING (order_id)
    JOIN customers USING (customer_id)
    GROUP BY city
)
SELECT sales.*, avg_del_time,
       (total_orders - min(total_orders) OVER ())
           / greatest(max(total_orders) OVER () - min(total_orders) OVER (), 1) AS demand_score
FROM sales
JOIN times USING (city)
ORDER BY total_orders DESC, city
