WITH banded AS (
    SELECT CASE WHEN delivery_time_minutes <= 45 THEN 'on_time'
                WHEN delivery_time_minutes <= 60 THEN 'late'
                ELSE 'very_late' END AS band,
           CASE band WHEN 'on_time' THEN 4.25 WHEN 'late' THEN 3.70 ELSE 3.35 END AS expected_rating,
           delivery_rating
    FROM (SELECT DISTINCT * FROM deliveries)
    JOIN (SELECT DISTINCT * FROM food_orders) USING (order_id)
    WHERE order_status = 'Delivered' AND delivery_time_minutes IS NOT NULL
)
SELECT band,
       count(*) AS delivery_count,
       count(delivery_rating) AS rated_count,
       expected_rating,
       avg(delivery_rating) AS actual_rating,
       avg(delivery_rating - expected_rating) AS rating_gap
FROM banded
GROUP BY band, expected_rating
