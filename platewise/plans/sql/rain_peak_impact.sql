WITH placed AS (
    SELECT order_id, order_status, order_value,
           coalesce(is_rainy, false) AS is_rainy,
           event_name IS NOT NULL AS is_event,
           left(order_time, 2) IN ('12', '13', '14', '19', '20', '21', '22') AS is_peak
    FROM (SELECT DISTINCT * FROM food_orders)
    JOIN calendar_days ON calendar_date = order_date
    WHERE regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
sales AS (
    SELECT is_rainy, is_event, is_peak,
           count(*) AS order_count,
           avg(if(order_status = 'Cancelled', 100, 0)) AS cancel_pct,
           avg(order_value) FILTER (order_status = 'Delivered') AS avg_order_value
    FROM placed
    GROUP BY ALL
),
times AS (
    SELECT is_rainy, is_event, is_peak, avg(delivery_time_minutes) AS avg_delivery_minutes
    FROM placed
    JOIN (SELECT DISTINCT * FROM deliveries) USING (order_id)
    WHERE order_status = 'Delivered'
    GROUP BY ALL
)
SELECT sales.*, avg_delivery_minutes
FROM sales
LEFT JOIN times USING (is_rainy, is_event, is_peak)
