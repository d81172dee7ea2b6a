SELECT DISTINCT delivery_id, order_id, partner_id, customer_id, restaurant_id, order_date,
       delivery_time_minutes, if(delivery_time_minutes > 60, 'very_late', 'late') AS band
FROM deliveries
JOIN food_orders USING (order_id)
WHERE order_status = 'Delivered' AND delivery_time_minutes > 45
