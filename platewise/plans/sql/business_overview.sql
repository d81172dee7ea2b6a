SELECT count(*) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_revenue,
       (round(sum(order_value * 100) / count(order_value)) / 100)::DECIMAL(10, 2)
           AS avg_order_value,
       count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
       (round(10000 * cancelled_orders / nullif(total_orders, 0)) / 100)::DECIMAL(5, 2)
           AS cancellation_rate_pct
FROM food_orders
