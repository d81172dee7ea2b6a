SELECT 'stored' AS basis,
       count(avg_rating) AS partner_ratings,
       avg(avg_rating) AS partner_mean,
       (SELECT count(rating) FROM restaurants) AS restaurant_ratings,
       (SELECT avg(rating) FROM restaurants) AS restaurant_mean
FROM delivery_partners
UNION ALL
SELECT 'per_delivery', count(delivery_rating), avg(delivery_rating),
       count(restaurant_rating), avg(restaurant_rating)
FROM (SELECT DISTINCT * FROM deliveries)
