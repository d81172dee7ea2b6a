SELECT strftime(order_date, '%Y-%m') AS month,
       coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS revenue,
       day(last_day(min(order_date)))::INT AS days_in_month,
       revenue / days_in_month * 30 AS revenue_normalized
FROM (SELECT DISTINCT * FROM food_orders)
LEFT JOIN (SELECT DISTINCT * FROM deliveries) USING (order_id)
WHERE order_status = 'Delivered' AND order_date IS NOT NULL
GROUP BY month
ORDER BY month
