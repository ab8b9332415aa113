-- Core rows of the historic extract.
WITH extract AS (SELECT DISTINCT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id, NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id, NULLIF(user_session, '') AS user_session FROM store_events WHERE event_time <= TIMESTAMPTZ '2024-01-14 00:00:00+00')
SELECT event_time, event_type, product_id, category_id, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[2], '') AS sub_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[3], '') AS subsub_category, brand, price, user_id, user_session FROM extract
