WITH completed AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
trips AS (FROM (SELECT DISTINCT * FROM deliveries) JOIN completed USING (order_id)),
accounts (kind, account_id, old_value, steps_in_one) AS (
    SELECT 'customer', customer_id, avg_order_value, 100 FROM customers
    UNION ALL SELECT 'restaurant', restaurant_id, rating, 10 FROM restaurants
    UNION ALL SELECT 'partner', partner_id, avg_rating, 10 FROM delivery_partners
),
observations (kind, account_id, value) AS (
    SELECT 'customer', customer_id, order_value FROM completed
    UNION ALL SELECT 'restaurant', restaurant_id, restaurant_rating FROM trips
    UNION ALL SELECT 'partner', partner_id, delivery_rating FROM trips
),
totals AS (
    SELECT kind, account_id, old_value, steps_in_one, count(value) AS value_count,
           sum(value * steps_in_one)::HUGEINT AS steps
    FROM accounts LEFT JOIN observations USING (kind, account_id)
    GROUP BY ALL
)
SELECT kind, account_id, old_value::DECIMAL(10, 2) AS old_value, value_count,
       coalesce((sign(steps) * ((2 * abs(steps) + value_count) // (2 * value_count))
                 * (100 // steps_in_one))::DECIMAL(18, 0) * 0.01,
                old_value)::DECIMAL(10, 2) AS new_value
FROM totals
