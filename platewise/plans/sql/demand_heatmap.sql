WITH weekdays (day_no, day_of_week) AS (
    VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
           (6, 'Saturday'), (7, 'Sunday')
),
cells AS (
    SELECT isodow(order_date) AS day_no,
           count(*) FILTER (left(order_time, 2) = '00') AS h00,
           count(*) FILTER (left(order_time, 2) = '01') AS h01,
           count(*) FILTER (left(order_time, 2) = '02') AS h02,
           count(*) FILTER (left(order_time, 2) = '03') AS h03,
           count(*) FILTER (left(order_time, 2) = '04') AS h04,
           count(*) FILTER (left(order_time, 2) = '05') AS h05,
           count(*) FILTER (left(order_time, 2) = '06') AS h06,
           count(*) FILTER (left(order_time, 2) = '07') AS h07,
           count(*) FILTER (left(order_time, 2) = '08') AS h08,
           count(*) FILTER (left(order_time, 2) = '09') AS h09,
           count(*) FILTER (left(order_time, 2) = '10') AS h10,
           count(*) FILTER (left(order_time, 2) = '11') AS h11,
           count(*) FILTER (left(order_time, 2) = '12') AS h12,
           count(*) FILTER (left(order_time, 2) = '13') AS h13,
           count(*) FILTER (left(order_time, 2) = '14') AS h14,
           count(*) FILTER (left(order_time, 2) = '15') AS h15,
           count(*) FILTER (left(order_time, 2) = '16') AS h16,
           count(*) FILTER (left(order_time, 2) = '17') AS h17,
           count(*) FILTER (left(order_time, 2) = '18') AS h18,
           count(*) FILTER (left(order_time, 2) = '19') AS h19,
           count(*) FILTER (left(order_time, 2) = '20') AS h20,
           count(*) FILTER (left(order_time, 2) = '21') AS h21,
           count(*) FILTER (left(order_time, 2) = '22') AS h22,
           count(*) FILTER (left(order_time, 2) = '23') AS h23
    FROM food_orders
    WHERE regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    GROUP BY day_no
)
SELECT weekdays.*, cells.* EXCLUDE (day_no)
FROM weekdays
LEFT JOIN cells USING (day_no)
ORDER BY day_no
