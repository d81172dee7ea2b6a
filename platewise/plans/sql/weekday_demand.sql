WITH weekdays (day_no, day_of_week) AS (
    VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
           (6, 'Saturday'), (7, 'Sunday')
)
SELECT day_no, day_of_week, nullif(count(order_date), 0) AS order_count
FROM weekdays
LEFT JOIN (SELECT DISTINCT * FROM food_orders) ON isodow(order_date) = day_no
GROUP BY ALL
ORDER BY day_no
