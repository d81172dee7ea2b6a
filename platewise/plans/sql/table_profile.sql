SELECT 'customers' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE customers))::INT AS column_count
FROM customers
UNION ALL
SELECT 'restaurants' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE restaurants))::INT AS column_count
FROM restaurants
UNION ALL
SELECT 'delivery_partners' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE delivery_partners))::INT AS column_count
FROM delivery_partners
UNION ALL
SELECT 'food_orders' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE food_orders))::INT AS column_count
FROM food_orders
UNION ALL
SELECT 'deliveries' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE deliveries))::INT AS column_count
FROM deliveries
