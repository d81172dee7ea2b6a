WITH earned AS (
    SELECT order_id, customer_id, floor(order_value / 500)::INT AS coupon_count
    FROM (SELECT DISTINCT * FROM food_orders)
    WHERE order_status = 'Delivered' AND order_value >= 500
)
SELECT order_id, unnest(range(1, coupon_count + 1))::INT AS coupon_no, customer_id, coupon_count
FROM earned
