WITH placed AS (
    SELECT DISTINCT * FROM food_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
),
completed AS (SELECT DISTINCT customer_id, order_date FROM placed WHERE order_status = 'Delivered'),
judged AS (
    SELECT order_status,
           (SELECT max(delivery_time_minutes) FROM deliveries WHERE order_id = placed.order_id)
               AS minutes,
           EXISTS (FROM completed
                   WHERE customer_id = placed.customer_id AND order_date < placed.order_date)
               AS is_returning,
           EXISTS (FROM completed
                   WHERE customer_id = placed.customer_id
                     AND order_date - placed.order_date BETWEEN 1 AND 60) AS is_reordered
    FROM placed
    WHERE DATE '2025-01-01' - order_date > 60
      AND order_status IN ('Delivered', 'Cancelled', 'Failed')
)
SELECT CASE WHEN order_status <> 'Delivered' THEN lower(order_status)
            WHEN minutes > 60 THEN 'very_late'
            WHEN minutes > 45 THEN 'late'
            WHEN minutes IS NOT NULL THEN 'on_time'
            ELSE 'untimed' END AS experience,
       is_returning, count(*) AS order_count, count(*) FILTER (is_reordered) AS reordered_count,
       100 * reordered_count / order_count AS reorder_pct
FROM judged
GROUP BY experience, is_returning
ORDER BY experience, is_returning
