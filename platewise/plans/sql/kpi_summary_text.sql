WITH distinct_deliveries AS (SELECT DISTINCT * FROM deliveries),
clean_deliveries AS (
    SELECT * REPLACE (coalesce(
        delivery_time_minutes,
        (SELECT median(delivery_time_minutes::DOUBLE)::DECIMAL(6, 2) FROM distinct_deliveries)
    )::DECIMAL(6, 2) AS delivery_time_minutes)
    FROM distinct_deliveries
),
clean_orders AS (SELECT DISTINCT * FROM food_orders),
figures AS (
    SELECT (SELECT count(*) FROM clean_orders) AS placed,
           (SELECT count(*) FROM clean_orders WHERE order_status = 'Cancelled') AS cancelled,
           round_even(coalesce(sum(order_value * 100), 0) / 100, 0)::BIGINT AS revenue,
           round_even(sum(delivery_time_minutes * 100) / (10 * count(delivery_time_minutes)), 0)
               / 10 AS mean_minutes,
           count(DISTINCT customer_id) AS active
    FROM clean_orders
    LEFT JOIN clean_deliveries USING (order_id)
    WHERE order_status = 'Delivered'
)
SELECT unnest([1, 2, 3, 4, 5]) AS line_no,
       unnest(['Total Orders', 'Total Revenue', 'Avg Delivery Time', 'Cancellation Rate',
               'Active Customers']) AS label,
       unnest([format('{:,}', placed),
               'Rs.' || format('{:,}', revenue),
               mean_minutes::DECIMAL(6, 1) || ' min',
               (round_even(1000 * cancelled / nullif(placed, 0), 0) / 10)::DECIMAL(4, 1) || '%',
               format('{:,}', active)]) AS value_text
FROM figures
ORDER BY line_no
