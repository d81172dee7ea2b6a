WITH distinct_deliveries AS (SELECT DISTINCT * FROM deliveries),
clean_deliveries AS (
    SELECT * REPLACE (coalesce(
        delivery_time_minutes,
        (SELECT median(delivery_time_minutes::DOUBLE)::DECIMAL(6, 2) FROM distinct_deliveries)
    )::DECIMAL(6, 2) AS delivery_time_minutes)
    FROM distinct_deliveries
),
clean_orders AS (SELECT DISTINCT * FROM food_orders)
SELECT (SELECT count(*) FROM clean_orders) AS total_orders,
       (SELECT 100 * avg(coalesce(order_status = 'Cancelled', false)::INT) FROM clean_orders)
           AS cancel_rate,
       coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_revenue,
       avg(delivery_time_minutes) AS avg_del_time,
       count(DISTINCT customer_id) AS active_customers
FROM clean_orders
LEFT JOIN clean_deliveries USING (order_id)
WHERE order_status = 'Delivered'
