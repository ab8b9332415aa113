-- Distinct history rows up to the cutoff, empty strings read as NULL.
SELECT DISTINCT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id, NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id, NULLIF(user_session, '') AS user_session FROM store_events WHERE event_time <= TIMESTAMPTZ '2024-01-14 00:00:00+00'
