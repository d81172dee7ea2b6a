SELECT nullif(customer_id, '') AS customer_id,
       nullif(customer_name, '') AS customer_name,
       nullif(city, '') AS city,
       signup_date,
       nullif(loyalty_tier, '') AS loyalty_tier,
       avg_order_value,
       nullif(preferred_payment_method, '') AS preferred_payment_method
FROM customers
