WITH priced AS (
    SELECT order_id, order_value,
           (CASE price_category WHEN 'Budget' THEN 0.85 WHEN 'Premium' THEN 1.25 ELSE 1.00 END
            * coalesce(event_multiplier, 1.00)
            * if(is_rainy AND cuisine IN ('Biryani', 'Fast Food', 'North Indian'), 1.10, 1.00)
           )::DECIMAL(10, 6) AS price_factor
    FROM (SELECT DISTINCT * FROM food_orders)
    LEFT JOIN restaurants USING (restaurant_id)
    LEFT JOIN calendar_days ON calendar_date = order_date
),
limited AS (
    SELECT *, least(greatest(order_value::DECIMAL(20, 2) * price_factor, 150), 1200) AS exact_value
    FROM priced
)
SELECT order_id, order_value, price_factor,
       CASE WHEN order_value IS NOT NULL
            THEN (round_even((exact_value * 100)::DOUBLE, 0) / 100)::DECIMAL(10, 2)
       END AS adjusted_value
FROM limited
