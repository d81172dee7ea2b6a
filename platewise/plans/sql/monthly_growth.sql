WITH months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, sum(order_value)::DECIMAL(20, 2) AS revenue
    FROM food_orders
    WHERE order_status = 'Delivered'
    GROUP BY month
),
compared AS (
    SELECT *,
           (SELECT earlier.revenue FROM months earlier
            WHERE earlier.month < months.month
            ORDER BY earlier.month DESC LIMIT 1) AS prev_month_revenue
    FROM months
)
SELECT *,
       (round(1000000 * (revenue - prev_month_revenue) / nullif(100 * prev_month_revenue, 0)) / 100
       )::DECIMAL(24, 2) AS mom_growth_pct
FROM compared
ORDER BY month NULLS FIRST
