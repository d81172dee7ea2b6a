WITH records AS (
    SELECT file_name,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}') THEN
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM export_lines
    WHERE table_name = 'orders' AND line_no <> 1 AND line_text <> ''
),
typed AS (
    SELECT file_name, fields,
           if(length(fields[1]) <= 20, fields[1], NULL) AS order_id,
           if(length(fields[2]) <= 20, fields[2], NULL) AS customer_id,
           if(length(fields[3]) <= 20, fields[3], NULL) AS restaurant_id,
           if(regexp_full_match(fields[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[4] >= '0001',
              try_cast(fields[4] AS DATE), NULL) AS order_date,
           if(regexp_full_match(fields[5], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'),
              fields[5], NULL) AS order_time,
           if(regexp_full_match(fields[6], '-?[0-9]+([.][0-9]+)?'),
              try_cast(fields[6] AS DECIMAL(10, 2)), NULL) AS order_value,
           if(length(fields[7]) <= 50, fields[7], NULL) AS payment_method,
           if(length(fields[8]) <= 20, fields[8], NULL) AS order_status
    FROM records
)
SELECT * EXCLUDE (fields),
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN list_count(fields) > list_count([
                order_id, customer_id, restaurant_id, order_date::VARCHAR, order_time,
                order_value::VARCHAR, payment_method, order_status]) THEN 'bad_value'
            ELSE 'ok' END AS parse_status
FROM typed
