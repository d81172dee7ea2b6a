WITH distinct_deliveries AS (SELECT DISTINCT * FROM deliveries),
clean_deliveries AS (
    SELECT * REPLACE (coalesce(
        delivery_time_minutes,
        (SELECT median(delivery_time_minutes::DOUBLE)::DECIMAL(6, 2) FROM distinct_deliveries)
    )::DECIMAL(6, 2) AS delivery_time_minutes)
    FROM distinct_deliveries
),
times AS (
    SELECT delivery_time_minutes AS value
    FROM clean_deliveries
    WHERE order_id IN (SELECT order_id FROM food_orders WHERE order_status = 'Delivered')
),
bins AS (
    SELECT unnest(range(1, 31))::INT AS bin_no,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           if(min(value) = max(value), 1, max(value) - min(value)) AS span,
           avg(value) AS mean_minutes,
           median(value::DOUBLE) AS median_minutes
    FROM times
    HAVING count(value) > 0
)
SELECT bin_no,
       (30 * low + span * (bin_no - 1)) / 30 AS lower_edge,
       (30 * low + span * bin_no) / 30 AS upper_edge,
       (SELECT count(*) FROM times
        WHERE 30 * (value - low) >= span * (bin_no - 1)
          AND (30 * (value - low) < span * bin_no OR bin_no = 30)) AS order_count,
       mean_minutes, median_minutes
FROM bins
ORDER BY bin_no
