-- Rows, NULL rows, NaN rows, blank strings and distinct values per column of the history.
SELECT 'event_time' AS column_name, count(*) AS rows, count(*) - count(event_time) AS null_rows, 0 AS nan_rows, 0 AS empty_rows, count(DISTINCT event_time) AS distinct_values FROM store_events
UNION ALL SELECT 'event_type', count(*), count(*) - count(event_type), 0, count(*) FILTER (WHERE trim(event_type) = ''), count(DISTINCT event_type) FROM store_events
UNION ALL SELECT 'product_id', count(*), count(*) - count(product_id), 0, 0, count(DISTINCT product_id) FROM store_events
UNION ALL SELECT 'category_id', count(*), count(*) - count(category_id), 0, 0, count(DISTINCT category_id) FROM store_events
UNION ALL SELECT 'category_code', count(*), count(*) - count(category_code), 0, count(*) FILTER (WHERE trim(category_code) = ''), count(DISTINCT category_code) FROM store_events
UNION ALL SELECT 'brand', count(*), count(*) - count(brand), 0, count(*) FILTER (WHERE trim(brand) = ''), count(DISTINCT brand) FROM store_events
UNION ALL SELECT 'price', count(*), count(*) - count(price), count(*) FILTER (WHERE isnan(price)), 0, count(DISTINCT price + 0.0) FROM store_events
UNION ALL SELECT 'user_id', count(*), count(*) - count(user_id), 0, 0, count(DISTINCT user_id) FROM store_events
UNION ALL SELECT 'user_session', count(*), count(*) - count(user_session), 0, count(*) FILTER (WHERE trim(user_session) = ''), count(DISTINCT user_session) FROM store_events
