WITH with_median AS (
    SELECT *, (median(delivery_time_minutes::DOUBLE) OVER ())::DECIMAL(6, 2) AS median_minutes
    FROM (SELECT DISTINCT * FROM deliveries)
)
SELECT delivery_id, order_id, partner_id, distance_km,
       coalesce(delivery_time_minutes, median_minutes)::DECIMAL(6, 2) AS delivery_time_minutes,
       delivery_rating, restaurant_rating,
       with_median.delivery_time_minutes IS NULL AND median_minutes IS NOT NULL AS was_filled
FROM with_median
