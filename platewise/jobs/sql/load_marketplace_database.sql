WITH declared (table_name, place, column_name, kind, size, scale) AS (
    VALUES ('customers', 1, 'customer_id', 'varchar', 20, NULL),
           ('customers', 2, 'customer_name', 'varchar', 100, NULL),
           ('customers', 3, 'city', 'varchar', 50, NULL),
           ('customers', 4, 'signup_date', 'date', NULL, NULL),
           ('customers', 5, 'loyalty_tier', 'varchar', 20, NULL),
           ('customers', 6, 'avg_order_value', 'decimal', 10, 2),
           ('customers', 7, 'preferred_payment_method', 'varchar', 50, NULL),
           ('restaurants', 1, 'restaurant_id', 'varchar', 20, NULL),
           ('restaurants', 2, 'restaurant_name', 'varchar', 100, NULL),
           ('restaurants', 3, 'city', 'varchar', 50, NULL),
           ('restaurants', 4, 'cuisine', 'varchar', 50, NULL),
           ('restaurants', 5, 'avg_prep_time_minutes', 'int', NULL, NULL),
           ('restaurants', 6, 'rating', 'decimal', 3, 1),
           ('restaurants', 7, 'price_category', 'varchar', 20, NULL),
           ('delivery_partners', 1, 'partner_id', 'varchar', 20, NULL),
           ('delivery_partners', 2, 'partner_name', 'varchar', 100, NULL),
           ('delivery_partners', 3, 'city', 'varchar', 50, NULL),
           ('delivery_partners', 4, 'experience_years', 'decimal', 4, 1),
           ('delivery_partners', 5, 'vehicle_type', 'varchar', 20, NULL),
           ('delivery_partners', 6, 'join_date', 'date', NULL, NULL),
           ('delivery_partners', 7, 'avg_rating', 'decimal', 3, 1),
           ('orders', 1, 'order_id', 'varchar', 20, NULL),
           ('orders', 2, 'customer_id', 'varchar', 20, NULL),
           ('orders', 3, 'restaurant_id', 'varchar', 20, NULL),
           ('orders', 4, 'order_date', 'date', NULL, NULL),
           ('orders', 5, 'order_time', 'time', NULL, NULL),
           ('orders', 6, 'order_value', 'decimal', 10, 2),
           ('orders', 7, 'payment_method', 'varchar', 50, NULL),
           ('orders', 8, 'order_status', 'varchar', 20, NULL),
           ('deliveries', 1, 'delivery_id', 'varchar', 20, NULL),
           ('deliveries', 2, 'order_id', 'varchar', 20, NULL),
           ('deliveries', 3, 'partner_id', 'varchar', 20, NULL),
           ('deliveries', 4, 'distance_km', 'decimal', 5, 2),
           ('deliveries', 5, 'delivery_time_minutes', 'decimal', 5, 1),
           ('deliveries', 6, 'delivery_rating', 'decimal', 3, 1),
           ('deliveries', 7, 'restaurant_rating', 'decimal', 3, 1)
),
records AS (
    SELECT line_id, table_name,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
               AS fields
    FROM export_lines
    WHERE line_no <> 1
      AND table_name IN ('customers', 'restaurants', 'delivery_partners', 'orders', 'deliveries')
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
      AND len(fields) = if(table_name = 'orders', 8, 7)
),
cells AS (
    SELECT line_id, table_name, place, column_name, kind, fields[place] AS raw_value,
           try_cast(regexp_extract(raw_value, '^-?[0-9]+([.][0-9]{1,3})?') AS DECIMAL(30, 3)) AS cut,
           if(scale = 1, round(cut, 1), round(cut, 2)) AS number,
           CASE WHEN raw_value IS NULL THEN NULL
                WHEN kind = 'varchar' THEN if(length(raw_value) > size, 'too_long', NULL)
                WHEN kind = 'time' THEN
                    if(regexp_full_match(raw_value, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'),
                       NULL, 'bad_time')
                WHEN kind = 'date' THEN
                    if(regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_cast(raw_value AS DATE) >= DATE '0001-01-01', NULL, 'bad_date')
                WHEN NOT regexp_full_match(raw_value, '-?[0-9]+([.][0-9]+)?') THEN 'bad_number'
                WHEN kind = 'int' AND contains(raw_value, '.') THEN 'bad_number'
                WHEN kind = 'int' THEN
                    if(number BETWEEN -2147483648 AND 2147483647, NULL, 'out_of_range')
                ELSE if(abs(number) < 10 ** (size - scale), NULL, 'out_of_range')
           END AS problem
    FROM records
    JOIN declared USING (table_name)
),
typed AS (
    SELECT line_id, count(problem) AS problems,
           list(if(kind IN ('int', 'decimal'), number::VARCHAR, raw_value) ORDER BY place) AS vals
    FROM cells
    GROUP BY line_id
),
screened AS (
    SELECT table_name, vals,
           CASE WHEN problems IS NULL THEN 'malformed'
                WHEN problems > 0 THEN 'bad_value'
                WHEN vals[1] IS NULL THEN 'missing_key'
                WHEN row_number() OVER (PARTITION BY table_name, problems, vals) > 1 THEN 'repeated'
           END AS fault
    FROM export_lines
    LEFT JOIN typed USING (line_id)
    WHERE line_no <> 1 AND line_text <> ''
),
keyed AS (
    SELECT table_name, vals[1] AS id, vals[2] AS first_link, vals[3] AS second_link,
           coalesce(fault, if(count(*) OVER (PARTITION BY table_name, fault, vals[1]) > 1,
                              'key_conflict', NULL)) AS fault
    FROM screened
),
sound AS (SELECT * FROM keyed WHERE fault IS NULL),
loaded_orders AS (
    SELECT *
    FROM sound
    WHERE table_name = 'orders'
      AND (first_link IS NULL
           OR first_link IN (SELECT id FROM sound WHERE table_name = 'customers'))
      AND (second_link IS NULL
           OR second_link IN (SELECT id FROM sound WHERE table_name = 'restaurants'))
),
loaded_rows AS (
    SELECT * FROM sound WHERE table_name NOT IN ('orders', 'deliveries')
    UNION ALL
    SELECT * FROM loaded_orders
    UNION ALL
    SELECT *
    FROM sound
    WHERE table_name = 'deliveries'
      AND (first_link IS NULL OR first_link IN (SELECT id FROM loaded_orders))
      AND (second_link IS NULL
           OR second_link IN (SELECT id FROM sound WHERE table_name = 'delivery_partners'))
),
outcomes AS (
    SELECT table_name,
           coalesce(keyed.fault, if(loaded_rows.id IS NULL, 'orphan', 'loaded')) AS outcome
    FROM keyed
    LEFT JOIN loaded_rows USING (table_name, id)
)
SELECT table_name,
       count(outcome) AS data_lines,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'missing_key') AS missing_key,
       count(*) FILTER (outcome = 'repeated') AS repeated,
       count(*) FILTER (outcome = 'key_conflict') AS key_conflict,
       count(*) FILTER (outcome = 'orphan') AS orphan,
       count(*) FILTER (outcome = 'loaded') AS loaded
FROM (SELECT DISTINCT table_name FROM declared)
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name
