SELECT city,
       left(order_time, 2)::INT AS order_hour,
       count(*) AS delivery_count,
       quantile_disc(delivery_time_minutes, 0.5) AS p50_minutes,
       quantile_disc(delivery_time_minutes, 0.9) AS p90_minutes,
       quantile_disc(delivery_time_minutes, 0.99) AS p99_minutes
FROM (SELECT DISTINCT * FROM deliveries)
JOIN (SELECT DISTINCT * FROM food_orders) USING (order_id)
JOIN customers USING (customer_id)
WHERE order_status = 'Delivered' AND delivery_time_minutes IS NOT NULL AND city IS NOT NULL
  AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY city, order_hour
