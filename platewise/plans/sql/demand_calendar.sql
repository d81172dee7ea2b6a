WITH daily AS (
    SELECT calendar_date,
           [0.10, 0.11, 0.12, 0.12, 0.16, 0.20, 0.19][isodow(calendar_date)]
               * coalesce(event_multiplier, 1)
               * (1 + 0.4 * (calendar_date - min(calendar_date) OVER ())
                      / (max(calendar_date) OVER () - min(calendar_date) OVER () + 1))
               * if(is_rainy, 1.10, 1) AS demand_weight,
           (SELECT count(DISTINCT order_id) FROM food_orders WHERE order_date = calendar_date)
               AS order_count
    FROM calendar_days
)
SELECT calendar_date, demand_weight,
       demand_weight / nullif(sum(demand_weight) OVER (), 0) AS expected_share,
       order_count,
       order_count / nullif(sum(order_count) OVER (), 0) AS actual_share
FROM daily
ORDER BY calendar_date
