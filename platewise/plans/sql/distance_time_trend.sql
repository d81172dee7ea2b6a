WITH distinct_deliveries AS (SELECT DISTINCT * FROM deliveries),
clean_deliveries AS (
    SELECT * REPLACE (coalesce(
        delivery_time_minutes,
        (SELECT median(delivery_time_minutes::DOUBLE)::DECIMAL(6, 2) FROM distinct_deliveries)
    )::DECIMAL(6, 2) AS delivery_time_minutes)
    FROM distinct_deliveries
),
points AS (
    SELECT unnest(range(1, 101))::INT AS point_no,
           regr_slope(delivery_time_minutes, distance_km) AS slope,
           regr_intercept(delivery_time_minutes, distance_km) AS intercept,
           min(distance_km)::DOUBLE AS shortest,
           max(distance_km)::DOUBLE AS longest
    FROM clean_deliveries
    WHERE delivery_time_minutes IS NOT NULL
    HAVING count(DISTINCT distance_km) > 1
)
SELECT point_no,
       shortest + (longest - shortest) * (point_no - 1) / 99 AS distance_km,
       intercept + slope * distance_km AS fitted_minutes,
       slope, intercept
FROM points
ORDER BY point_no
