WITH told AS (
    SELECT product_id, event_time,
        lower(regexp_replace(nullif(brand, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS brand,
        nullif(category_code, '') AS category_code,
        CASE WHEN isnan(price) THEN NULL ELSE price + 0.0 END AS price
    FROM (FROM store_events UNION ALL FROM store_events_live)
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), instants AS (
    SELECT product_id, event_time, min(brand) AS brand, min(category_code) AS category_code, min(price) AS price
    FROM told GROUP BY ALL
), known AS (
    SELECT product_id, event_time,
        last_value(brand IGNORE NULLS) OVER so_far AS brand,
        last_value(category_code IGNORE NULLS) OVER so_far AS category_code,
        last_value(price IGNORE NULLS) OVER so_far AS price
    FROM instants WINDOW so_far AS (PARTITION BY product_id ORDER BY event_time)
), changes AS (
    SELECT *, row_number() OVER each_product = 1
        OR brand IS DISTINCT FROM lag(brand) OVER each_product
        OR category_code IS DISTINCT FROM lag(category_code) OVER each_product
        OR price IS DISTINCT FROM lag(price) OVER each_product AS starts
    FROM known WINDOW each_product AS (PARTITION BY product_id ORDER BY event_time)
)
SELECT product_id, event_time AS valid_from,
    lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to, brand, category_code, price
FROM changes WHERE starts
