SELECT CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN left(order_time, 2)::INT END AS order_hour,
       count(*) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS revenue
FROM food_orders
WHERE order_status = 'Delivered'
GROUP BY order_hour
ORDER BY total_orders DESC, order_hour NULLS FIRST
