SELECT city, order_date,
       left(order_time, 2)::INT AS order_hour,
       count(*) AS order_count,
       count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
       coalesce(sum(order_value) FILTER (order_status = 'Delivered'), 0)::DECIMAL(20, 2)
           AS delivered_revenue
FROM (SELECT DISTINCT * FROM food_orders)
LEFT JOIN customers USING (customer_id)
WHERE order_date IS NOT NULL
  AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY ALL
