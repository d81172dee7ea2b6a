WITH labels (kind, spelling) AS (
    SELECT 'payment', preferred_payment_method
    FROM customers
    UNION ALL
    SELECT unnest(['payment', 'status']), unnest([payment_method, order_status])
    FROM food_orders
),
standards AS (
    SELECT kind, spelling,
           first(spelling) OVER (PARTITION BY kind, lower(rtrim(spelling, ' '))
                                 ORDER BY count(*) DESC, spelling) AS standard
    FROM labels
    GROUP BY kind, spelling
)
SELECT food_orders.* REPLACE (payment.standard AS payment_method,
                              coalesce(known.spelling, status.standard) AS order_status)
FROM food_orders
LEFT JOIN (SELECT unnest(['Delivered', 'Cancelled', 'Failed', 'Placed']) AS spelling) known
    ON lower(known.spelling) = lower(rtrim(order_status, ' '))
LEFT JOIN standards payment ON payment.kind = 'payment' AND payment.spelling = payment_method
LEFT JOIN standards status ON status.kind = 'status' AND status.spelling = order_status
