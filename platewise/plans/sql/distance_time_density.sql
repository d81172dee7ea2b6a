WITH filled AS (
    SELECT distance_km,
           coalesce(delivery_time_minutes,
                    (median(delivery_time_minutes::DOUBLE) OVER ())::DECIMAL(6, 2)) AS duration
    FROM (SELECT DISTINCT * FROM deliveries)
)
SELECT floor(distance_km)::BIGINT AS from_km,
       (floor(duration / 2) * 2)::BIGINT AS from_minutes,
       count(*) AS delivery_count
FROM filled
WHERE distance_km IS NOT NULL AND duration IS NOT NULL
GROUP BY ALL
