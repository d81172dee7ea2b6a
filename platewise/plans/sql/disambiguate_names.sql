SELECT restaurant_id,
       row_number() OVER (PARTITION BY cuisine, restaurant_name ORDER BY restaurant_id) AS name_use,
       CASE WHEN name_use = 1 OR city IS NULL THEN restaurant_name
            ELSE restaurant_name || ' ' || city END AS display_name
FROM restaurants
