WITH best AS (
    SELECT restaurant_id, restaurant_name, cuisine,
           coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DISTINCT * FROM food_orders)
    LEFT JOIN (SELECT DISTINCT * FROM deliveries) USING (order_id)
    JOIN restaurants USING (restaurant_id)
    WHERE order_status = 'Delivered' AND restaurant_name IS NOT NULL AND cuisine IS NOT NULL
    GROUP BY ALL
    ORDER BY revenue DESC, restaurant_id
    LIMIT 10
)
SELECT *, revenue / 1000 AS revenue_thousands,
       restaurant_name || chr(10) || '(' || cuisine || ')' AS label
FROM best
ORDER BY revenue, restaurant_id DESC
