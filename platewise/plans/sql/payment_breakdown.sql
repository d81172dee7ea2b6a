SELECT payment_method,
       count(*) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_revenue,
       (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5, 2) AS pct_of_orders
FROM food_orders
GROUP BY payment_method
ORDER BY total_orders DESC, payment_method NULLS FIRST
