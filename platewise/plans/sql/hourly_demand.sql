SELECT left(order_time, 2)::INT AS order_hour,
       count(*) AS order_count,
       count(*) >= 0.8 * max(count(*)) OVER () AS is_peak
FROM (SELECT DISTINCT * FROM food_orders)
WHERE regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY order_hour
ORDER BY order_hour
