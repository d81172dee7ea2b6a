WITH spenders AS (
    SELECT customer_id, sum(order_value)::DECIMAL(20, 2) AS weight
    FROM (SELECT DISTINCT * FROM food_orders)
    WHERE order_status = 'Delivered' AND customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING weight > 0
),
shares AS (
    SELECT *,
           10 * count(*) OVER () * (weight * 100)::HUGEINT AS numerator,
           (sum(weight) OVER () * 100)::HUGEINT AS denominator
    FROM spenders
),
based AS (
    SELECT *,
           greatest(1, numerator // denominator + CASE
               WHEN 2 * (numerator % denominator) = denominator THEN (numerator // denominator) % 2
               WHEN 2 * (numerator % denominator) > denominator THEN 1
               ELSE 0 END)::BIGINT AS base_quota,
           numerator - base_quota * denominator AS remainder
    FROM shares
),
queued AS (
    SELECT *,
           sum(10 - base_quota) OVER () AS shortfall,
           row_number() OVER (ORDER BY remainder DESC, customer_id) AS turn_to_gain,
           row_number() OVER (ORDER BY remainder, customer_id) AS turn_to_lose
    FROM based
)
SELECT customer_id, weight, base_quota,
       base_quota + (turn_to_gain <= shortfall)::INT - (turn_to_lose <= -shortfall)::INT AS quota
FROM queued
