WITH figures AS (
    SELECT restaurant_id,
           count(*) AS total_orders,
           coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_revenue,
           sum(delivery_time_minutes * 10) / (10 * count(delivery_time_minutes)) AS mean_time,
           restaurant_name, cuisine, city, rating
    FROM food_orders
    LEFT JOIN deliveries USING (order_id)
    JOIN restaurants USING (restaurant_id)
    WHERE order_status = 'Delivered'
    GROUP BY ALL
),
scaled AS (
    SELECT * RENAME (mean_time AS avg_delivery_time),
           (rating - min(rating) OVER ())
               / coalesce(nullif(max(rating) OVER () - min(rating) OVER (), 0), 1)
               AS rating_n,
           (total_orders - min(total_orders) OVER ())
               / coalesce(nullif(max(total_orders) OVER () - min(total_orders) OVER (), 0), 1)
               AS orders_n,
           (total_revenue - min(total_revenue) OVER ())
               / coalesce(nullif(max(total_revenue) OVER () - min(total_revenue) OVER (), 0), 1)
               AS revenue_n,
           1 - (mean_time - min(mean_time) OVER ())
               / coalesce(nullif(max(mean_time) OVER () - min(mean_time) OVER (), 0), 1)
               AS speed_n
    FROM figures
),
scored AS (
    SELECT *,
           (round_even(
               round(4000 * rating_n + 3000 * orders_n + 2000 * revenue_n + 1000 * speed_n, 9), 0
           ) / 10000)::DECIMAL(5, 4) AS performance_score
    FROM scaled
)
SELECT *, row_number() OVER (ORDER BY performance_score DESC NULLS LAST, restaurant_id) AS rank
FROM scored
ORDER BY rank
