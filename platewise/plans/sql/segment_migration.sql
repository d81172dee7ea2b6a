WITH yearly AS (
    SELECT customer_id, year(order_date) AS order_year,
           coalesce(sum(order_value), 0) AS spend,
           CASE WHEN count(*) >= 10 AND spend >= 3000 THEN 'High Value'
                WHEN count(*) >= 5 AND spend >= 1500 THEN 'Regular'
                WHEN count(*) >= 2 THEN 'Occasional'
                ELSE 'At Risk' END AS segment
    FROM (SELECT DISTINCT * FROM food_orders)
    WHERE order_status = 'Delivered' AND customer_id IS NOT NULL
    GROUP BY customer_id, order_year
)
SELECT coalesce(earlier.segment, 'Inactive') AS from_segment,
       coalesce(later.segment, 'Inactive') AS to_segment,
       count(*) AS customer_count,
       coalesce(sum(earlier.spend), 0)::DECIMAL(20, 2) AS from_spend,
       coalesce(sum(later.spend), 0)::DECIMAL(20, 2) AS to_spend
FROM (SELECT * FROM yearly WHERE order_year = 2023) earlier
FULL JOIN (SELECT * FROM yearly WHERE order_year = 2024) later USING (customer_id)
GROUP BY ALL
