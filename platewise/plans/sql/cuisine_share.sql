SELECT cuisine, count(*) AS order_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (SELECT DISTINCT * FROM food_orders)
LEFT JOIN (SELECT DISTINCT * FROM deliveries) USING (order_id)
JOIN restaurants USING (restaurant_id)
WHERE order_status = 'Delivered' AND cuisine IS NOT NULL
GROUP BY cuisine
ORDER BY order_count, cuisine
