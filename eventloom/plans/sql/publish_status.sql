-- Status and added rows of each warehouse table when only the core table exists before.
WITH extract AS (SELECT DISTINCT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id, NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id, NULLIF(user_session, '') AS user_session FROM store_events_live WHERE event_time >= TIMESTAMPTZ '2024-01-14 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-01-15 00:00:00+00'), core AS (SELECT event_time, event_type, product_id, category_id, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[2], '') AS sub_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[3], '') AS subsub_category, brand, price, user_id, user_session FROM extract)
SELECT 'core_data' AS table_name, 'merged' AS status, (SELECT count(*) FROM (SELECT * FROM core EXCEPT SELECT * FROM core_store)) AS rows
UNION ALL SELECT 'revenue_data', 'created', (SELECT count(*) FROM core)
UNION ALL SELECT 'free_product_data', 'created', (SELECT count(*) FROM extract WHERE price = 0)
UNION ALL SELECT 'error_values', 'created', (SELECT count(*) FROM extract WHERE (event_time IS NULL OR event_type IS NULL OR product_id IS NULL OR category_id IS NULL OR category_code IS NULL OR brand IS NULL OR price IS NULL OR isnan(price) OR user_id IS NULL OR user_session IS NULL))
