WITH labels (kind, spelling) AS (
    SELECT unnest(['city', 'tier', 'payment']),
           unnest([city, loyalty_tier, preferred_payment_method])
    FROM customers
    UNION ALL
    SELECT unnest(['city', 'cuisine', 'price']), unnest([city, cuisine, price_category])
    FROM restaurants
    UNION ALL
    SELECT unnest(['city', 'vehicle']), unnest([city, vehicle_type])
    FROM delivery_partners
    UNION ALL
    SELECT unnest(['payment', 'status']), unnest([payment_method, order_status])
    FROM food_orders
),
known (known_kind, known_spelling) AS (
    SELECT 'status', unnest(['Delivered', 'Cancelled', 'Failed', 'Placed'])
    UNION ALL SELECT 'tier', unnest(['Bronze', 'Silver', 'Gold', 'Platinum'])
    UNION ALL SELECT 'price', unnest(['Budget', 'Mid-range', 'Premium'])
    UNION ALL SELECT 'vehicle', unnest(['Bike', 'Scooter'])
    UNION ALL SELECT 'cuisine', unnest(['Biryani', 'Fast Food', 'North Indian'])
)
SELECT kind, spelling,
       coalesce(min(known_spelling),
                first(spelling) OVER (PARTITION BY kind, lower(rtrim(spelling, ' '))
                                      ORDER BY count(*) DESC, spelling)) AS standard,
       count(*) AS uses
FROM labels
LEFT JOIN known ON known_kind = kind AND lower(known_spelling) = lower(rtrim(spelling, ' '))
GROUP BY kind, spelling
QUALIFY spelling <> standard
