-- The daily extracts of 2024-01-14 and 2024-01-15 together.
SELECT DISTINCT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id, NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id, NULLIF(user_session, '') AS user_session FROM store_events_live WHERE event_time >= TIMESTAMPTZ '2024-01-13 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-01-14 00:00:00+00'
UNION ALL
SELECT DISTINCT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id, NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id, NULLIF(user_session, '') AS user_session FROM store_events_live WHERE event_time >= TIMESTAMPTZ '2024-01-14 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-01-15 00:00:00+00'
