WITH winners AS (
    SELECT *
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT order_id, customer_id, restaurant_id, order_date, order_time, order_value,
       payment_method, order_status, update_id AS last_update_id
FROM winners
WHERE NOT is_deleted
UNION ALL
SELECT DISTINCT *, NULL
FROM food_orders
WHERE order_id NOT IN (SELECT order_id FROM winners)
