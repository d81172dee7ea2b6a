SELECT DISTINCT *, strftime(order_date, '%Y-%m') AS order_month
FROM food_orders
