SELECT order_id,
       row_number() OVER (ORDER BY order_date NULLS LAST, order_time NULLS LAST, order_id)
           AS serial_no,
       printf('ORD%07d', serial_no) AS new_id
FROM (SELECT DISTINCT * FROM food_orders)
