WITH last_deliveries AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS trips
    FROM (SELECT DISTINCT * FROM deliveries)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_id DESC) = 1
)
SELECT order_id, strftime(order_date, '%Y-%m') AS order_month, order_date, order_value,
       order_status, customers.city AS customer_city, loyalty_tier,
       restaurants.city AS restaurant_city, cuisine, price_category,
       coalesce(trips, 0) AS delivery_count, delivery_id, distance_km, delivery_time_minutes,
       delivery_rating, partner_id, vehicle_type
FROM (SELECT DISTINCT * FROM food_orders)
LEFT JOIN customers USING (customer_id)
LEFT JOIN restaurants USING (restaurant_id)
LEFT JOIN last_deliveries USING (order_id)
LEFT JOIN delivery_partners USING (partner_id)
