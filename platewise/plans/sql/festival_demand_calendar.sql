WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS calendar_date,
           min(order_date) AS first_day,
           max(order_date) - min(order_date) + 1 AS day_count
    FROM food_orders
),
placed AS (
    SELECT order_date AS calendar_date, count(DISTINCT order_id) AS orders
    FROM food_orders
    GROUP BY order_date
),
daily AS (
    SELECT calendar_date,
           -- The dates of Diwali.
           calendar_date - ['2019-10-27', '2020-11-14', '2021-11-04', '2022-10-24',
                            '2023-11-12', '2024-11-01', '2025-10-20', '2026-11-08',
                            '2027-10-29', '2028-10-17', '2029-11-05', '2030-10-26'
                           ][year(calendar_date) - 2018]::DATE
               AS days_after_diwali,
           -- The planned demand multipliers of festival days and of the cricket season.
           coalesce(
               CASE strftime(calendar_date, '%m-%d')
                   WHEN '01-01' THEN 1.30 WHEN '01-02' THEN 1.15
                   WHEN '02-13' THEN 1.10 WHEN '02-14' THEN 1.20
                   WHEN '08-14' THEN 1.10 WHEN '08-15' THEN 1.20
                   WHEN '12-24' THEN 1.20 WHEN '12-25' THEN 1.30 WHEN '12-26' THEN 1.15
                   WHEN '12-31' THEN 1.35 END,
               CASE month(calendar_date) WHEN 3 THEN 1.08 WHEN 4 THEN 1.12 WHEN 5 THEN 1.10 END,
               CASE WHEN days_after_diwali BETWEEN -2 AND 3
                    THEN [1.20, 1.30, 1.45, 1.35, 1.25, 1.15][days_after_diwali + 3] END,
               1)
               * [0.10, 0.11, 0.12, 0.12, 0.16, 0.20, 0.19][isodow(calendar_date)]
               * (1 + 0.4 * (calendar_date - first_day) / day_count) AS demand_weight,
           coalesce(orders, 0) AS order_count
    FROM days
    LEFT JOIN placed USING (calendar_date)
)
SELECT calendar_date, demand_weight,
       demand_weight / sum(demand_weight) OVER () AS expected_share,
       order_count,
       order_count / sum(order_count) OVER () AS actual_share
FROM daily
ORDER BY calendar_date
