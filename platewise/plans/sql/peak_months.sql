SELECT strftime(order_date, '%Y-%m') AS month,
       count(*) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
FROM food_orders
WHERE order_status = 'Delivered'
GROUP BY month
ORDER BY revenue_rank, month NULLS FIRST
