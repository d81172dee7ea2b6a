WITH profiles AS (
    SELECT loyalty_tier, count(*) AS customer_count, avg(avg_order_value) AS stored_avg_order_value
    FROM customers
    GROUP BY loyalty_tier
),
placed AS (
    SELECT loyalty_tier, count(*) AS order_count, avg(order_value) AS actual_avg_order_value
    FROM (SELECT DISTINCT * FROM food_orders)
    JOIN customers USING (customer_id)
    GROUP BY loyalty_tier
)
SELECT profiles.*, coalesce(order_count, 0) AS order_count, actual_avg_order_value
FROM profiles
LEFT JOIN placed ON profiles.loyalty_tier IS NOT DISTINCT FROM placed.loyalty_tier
