-- Error rows of the daily extract.
WITH extract AS (SELECT DISTINCT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id, NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id, NULLIF(user_session, '') AS user_session FROM store_events_live WHERE event_time >= TIMESTAMPTZ '2024-01-14 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-01-15 00:00:00+00')
SELECT * FROM extract WHERE (event_time IS NULL OR event_type IS NULL OR product_id IS NULL OR category_id IS NULL OR category_code IS NULL OR brand IS NULL OR price IS NULL OR isnan(price) OR user_id IS NULL OR user_session IS NULL)
