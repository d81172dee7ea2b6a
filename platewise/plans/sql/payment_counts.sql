SELECT payment_method, count(*) AS order_count
FROM (SELECT DISTINCT * FROM food_orders)
WHERE payment_method IS NOT NULL
GROUP BY payment_method
ORDER BY order_count DESC, payment_method
