SELECT 'food_orders' AS child_table, order_id AS child_id,
       'customer_id' AS column_name, customer_id AS missing_key
FROM food_orders
ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION
SELECT 'food_orders' AS child_table, order_id AS child_id,
       'restaurant_id' AS column_name, restaurant_id AS missing_key
FROM food_orders
ANTI JOIN restaurants USING (restaurant_id)
WHERE restaurant_id IS NOT NULL
UNION
SELECT 'deliveries' AS child_table, delivery_id AS child_id,
       'order_id' AS column_name, order_id AS missing_key
FROM deliveries
ANTI JOIN food_orders USING (order_id)
WHERE order_id IS NOT NULL
UNION
SELECT 'deliveries' AS child_table, delivery_id AS child_id,
       'partner_id' AS column_name, partner_id AS missing_key
FROM deliveries
ANTI JOIN delivery_partners USING (partner_id)
WHERE partner_id IS NOT NULL
