SELECT partner_id,
       CASE WHEN sum(delivery_rating) <= 0 THEN NULL
            WHEN sum(delivery_rating) <= 3.0 * count(delivery_rating) THEN 'Poor'
            WHEN sum(delivery_rating) <= 3.7 * count(delivery_rating) THEN 'Average'
            WHEN sum(delivery_rating) <= 4.3 * count(delivery_rating) THEN 'Good'
            WHEN sum(delivery_rating) <= 5.0 * count(delivery_rating) THEN 'Excellent' END AS tier,
       experience_years,
       avg(delivery_rating) AS avg_rating,
       count(*) AS delivery_count
FROM deliveries
JOIN delivery_partners USING (partner_id)
WHERE partner_name IS NOT NULL AND experience_years IS NOT NULL AND vehicle_type IS NOT NULL
GROUP BY ALL
HAVING tier IS NOT NULL
ORDER BY list_position(['Poor', 'Average', 'Good', 'Excellent'], tier), partner_id
