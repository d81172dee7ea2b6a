WITH placed AS (SELECT DISTINCT * FROM food_orders WHERE order_status = 'Delivered'),
favourite_restaurants AS (
    SELECT customer_id, restaurant_id AS favourite_restaurant_id
    FROM placed
    WHERE restaurant_id IS NOT NULL
    GROUP BY customer_id, restaurant_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, restaurant_id) = 1
),
favourite_cuisines AS (
    SELECT customer_id, cuisine AS favourite_cuisine
    FROM placed
    JOIN restaurants USING (restaurant_id)
    WHERE cuisine IS NOT NULL
    GROUP BY customer_id, cuisine
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, cuisine) = 1
),
gaps AS (
    SELECT customer_id,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM placed WHERE order_date IS NOT NULL)
),
rhythms AS (SELECT customer_id, median(gap) AS median_gap_days FROM gaps GROUP BY customer_id)
SELECT customer_id, count(*) AS order_count,
       favourite_restaurant_id, favourite_cuisine, median_gap_days,
       avg(if(payment_method = preferred_payment_method, 100, 0))
           FILTER (preferred_payment_method IS NOT NULL) AS preferred_payment_pct
FROM placed
JOIN customers USING (customer_id)
LEFT JOIN favourite_restaurants USING (customer_id)
LEFT JOIN favourite_cuisines USING (customer_id)
LEFT JOIN rhythms USING (customer_id)
GROUP BY ALL
