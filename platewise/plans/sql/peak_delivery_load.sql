WITH trips AS (
    SELECT city, order_date, order_date + try_cast(order_time AS TIME) AS begun,
           begun + to_seconds((delivery_time_minutes * 60)::BIGINT) AS ended
    FROM (SELECT DISTINCT * FROM deliveries)
    JOIN (SELECT DISTINCT * FROM food_orders) USING (order_id)
    JOIN customers USING (customer_id)
    WHERE delivery_time_minutes > 0 AND order_date IS NOT NULL AND city IS NOT NULL
      AND regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
instants AS (
    SELECT city, order_date, begun AS instant FROM trips
    UNION
    SELECT city, order_date, order_date::TIMESTAMP FROM trips
),
peaks AS (
    SELECT instants.*, count(*) AS peak_trips
    FROM instants JOIN trips ON trips.city = instants.city AND begun <= instant AND instant < ended
    GROUP BY instants.city, instants.order_date, instant
    QUALIFY row_number() OVER (PARTITION BY instants.city, instants.order_date
                               ORDER BY count(*) DESC, instant) = 1
)
SELECT city, order_date,
       (SELECT count(*) FROM trips WHERE city = peaks.city AND order_date = peaks.order_date)
           AS trip_count,
       peak_trips, strftime(instant, '%H:%M:%S') AS peak_time,
       (SELECT count(*) FROM delivery_partners WHERE city = peaks.city AND join_date <= order_date)
           AS partner_count
FROM peaks
