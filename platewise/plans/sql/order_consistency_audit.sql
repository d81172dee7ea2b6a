WITH checks AS (
    SELECT order_id,
           count(delivery_id) AS delivery_count,
           count(delivery_id) = 0 AS no_delivery,
           count(delivery_id) > 1 AS several_deliveries,
           bool_or(order_status <> 'Delivered'
                   AND (delivery_rating IS NOT NULL OR restaurant_rating IS NOT NULL))
               AS rated_not_delivered,
           bool_or(order_date < signup_date) AS before_signup,
           bool_or(order_date < join_date) AS before_partner_joined,
           bool_or(customers.city <> restaurants.city) AS city_mismatch
    FROM (SELECT DISTINCT * FROM food_orders)
    LEFT JOIN (SELECT DISTINCT * FROM deliveries) USING (order_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN restaurants USING (restaurant_id)
    LEFT JOIN delivery_partners USING (partner_id)
    GROUP BY order_id
)
SELECT order_id, issue, delivery_count
FROM checks
UNPIVOT (applies FOR issue IN (no_delivery, several_deliveries, rated_not_delivered,
                               before_signup, before_partner_joined, city_mismatch))
WHERE applies
