WITH records AS (
    SELECT line_id, table_name,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
               AS fields
    FROM export_lines
    WHERE line_no <> 1
      AND table_name IN ('customers', 'restaurants', 'delivery_partners', 'orders', 'deliveries')
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
      AND len(fields) = if(table_name = 'orders', 8, 7)
)
SELECT table_name, fields[1] AS key_value,
       count(*) AS line_count, count(DISTINCT fields) AS variant_count
FROM records
GROUP BY table_name, key_value
HAVING key_value IS NULL OR line_count > 1
