SELECT order_id,
       CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN left(order_time, 2)::INT END AS order_hour,
       order_hour IN (12, 13, 14, 19, 20, 21, 22) AS is_peak,
       dayname(order_date) IN ('Friday', 'Saturday', 'Sunday') AS is_weekend
FROM (SELECT DISTINCT * FROM food_orders)
