WITH cities AS (
    SELECT city, coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DISTINCT * FROM food_orders)
    JOIN customers USING (customer_id)
    WHERE order_status = 'Delivered' AND city IS NOT NULL
    GROUP BY city
)
SELECT city, revenue,
       row_number() OVER biggest_first AS city_rank,
       100 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct,
       100 * sum(revenue) OVER biggest_first / nullif(sum(revenue) OVER (), 0) AS cumulative_pct
FROM cities
WINDOW biggest_first AS (ORDER BY revenue DESC, city)
ORDER BY city_rank
