WITH events AS (
    SELECT DISTINCT *, false AS is_deleted FROM food_orders
    UNION ALL BY NAME
    (FROM order_updates
     QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY update_id DESC) = 1)
),
states AS (
    SELECT *, if(is_deleted, NULL, row(customer_id, restaurant_id, order_date, order_time,
                                       order_value, payment_method, order_status)) AS state
    FROM events
),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)
)
SELECT order_id, (count(state) OVER so_far)::INT AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER so_far AS valid_to,
       customer_id, restaurant_id, order_date, order_time, order_value, payment_method, order_status
FROM changes
WINDOW so_far AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)
QUALIFY NOT is_deleted
