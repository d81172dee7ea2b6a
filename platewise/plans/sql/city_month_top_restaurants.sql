WITH sales AS (
    SELECT customers.city, strftime(order_date, '%Y-%m') AS month, restaurant_id, restaurant_name,
           count(*) AS order_count,
           coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DISTINCT * FROM food_orders)
    JOIN customers USING (customer_id)
    JOIN restaurants USING (restaurant_id)
    WHERE order_status = 'Delivered' AND order_date IS NOT NULL AND customers.city IS NOT NULL
    GROUP BY ALL
)
SELECT city, month,
       (row_number() OVER (PARTITION BY city, month ORDER BY revenue DESC, restaurant_id))::INT
           AS market_rank,
       restaurant_id, restaurant_name, order_count, revenue,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY city, month), 0) AS share_pct
FROM sales
QUALIFY market_rank <= 3
