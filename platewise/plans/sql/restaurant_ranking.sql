SELECT restaurant_id, restaurant_name, cuisine, city, rating,
       count(*) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_revenue,
       (round(sum(delivery_time_minutes * 10) / count(delivery_time_minutes)) / 10)::DECIMAL(5, 1)
           AS avg_delivery_mins,
       rank() OVER (ORDER BY sum(order_value) DESC NULLS LAST) AS revenue_rank,
       rank() OVER (ORDER BY count(*) DESC) AS order_rank
FROM food_orders
JOIN restaurants USING (restaurant_id)
JOIN deliveries USING (order_id)
WHERE order_status = 'Delivered'
GROUP BY restaurant_id, restaurant_name, cuisine, city, rating
ORDER BY revenue_rank, restaurant_id
