WITH activity AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM food_orders
    WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
cells AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
           date_diff('month', first_date, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM activity
    GROUP BY ALL
),
cohorts AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM activity
    GROUP BY ALL
)
SELECT cells.*, cohort_size, 100 * active_customers / cohort_size AS retention_pct
FROM cells
JOIN cohorts USING (cohort_month)
