WITH winners AS (
    SELECT *
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT order_date, order_status,
       count(*) AS order_count,
       coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_value
FROM winners
WHERE NOT is_deleted
GROUP BY ALL
