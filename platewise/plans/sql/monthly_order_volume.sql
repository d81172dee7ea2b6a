SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count
FROM food_orders
WHERE order_date IS NOT NULL
GROUP BY month
ORDER BY month
