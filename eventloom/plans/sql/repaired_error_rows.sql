WITH told AS (
    SELECT DISTINCT product_id, event_time, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
        nullif(brand, '') AS brand, category_id, nullif(category_code, '') AS category_code
    FROM (FROM store_events UNION ALL FROM store_events_live)
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), instants AS (
    SELECT product_id, event_time, min(price) AS price, min(brand) AS brand, min(category_id) AS category_id,
        min(category_code) AS category_code
    FROM told GROUP BY ALL
), known AS (
    SELECT product_id, event_time,
        last_value(price IGNORE NULLS) OVER so_far AS price,
        last_value(brand IGNORE NULLS) OVER so_far AS brand,
        last_value(category_id IGNORE NULLS) OVER so_far AS category_id,
        last_value(category_code IGNORE NULLS) OVER so_far AS category_code
    FROM instants WINDOW so_far AS (PARTITION BY product_id ORDER BY event_time)
), repaired AS (
    SELECT e.event_time, e.event_type, e.product_id,
        coalesce(e.category_id, k.category_id) AS category_id,
        coalesce(e.category_code, k.category_code) AS category_code,
        coalesce(e.brand, k.brand) AS brand,
        CASE WHEN e.price IS NULL OR isnan(e.price) THEN coalesce(k.price, e.price) ELSE e.price END AS price,
        e.user_id, e.user_session
    FROM (
        -- Error rows of the daily extract.
        WITH extract AS (SELECT DISTINCT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id, NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id, NULLIF(user_session, '') AS user_session FROM store_events_live WHERE event_time >= TIMESTAMPTZ '2024-01-14 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-01-15 00:00:00+00')
        SELECT * FROM extract WHERE (event_time IS NULL OR event_type IS NULL OR product_id IS NULL OR category_id IS NULL OR category_code IS NULL OR brand IS NULL OR price IS NULL OR isnan(price) OR user_id IS NULL OR user_session IS NULL)
    ) e LEFT JOIN known k ON e.product_id = k.product_id AND e.event_time = k.event_time
)
SELECT *, event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
    AND category_code IS NOT NULL AND brand IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
    AND user_id IS NOT NULL AND user_session IS NOT NULL AS complete
FROM repaired
