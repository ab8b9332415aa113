-- Per event date: distinct core rows of the live feed, those the stored core table lacks,
-- and whether the date is the one the daily run of 2024-01-15 reads.
WITH extract AS (
  SELECT DISTINCT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id,
    NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id,
    NULLIF(user_session, '') AS user_session
  FROM store_events_live WHERE event_time IS NOT NULL
), core AS (SELECT DISTINCT event_time, event_type, product_id, category_id, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[2], '') AS sub_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[3], '') AS subsub_category, brand, price, user_id, user_session FROM extract),
missing AS (SELECT * FROM core EXCEPT SELECT * FROM core_store)
SELECT f.event_date, f.feed_rows, coalesce(m.missing_rows, 0) AS missing_rows, f.event_date = DATE '2024-01-14' AS in_window
FROM (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS feed_rows FROM core GROUP BY 1) f
LEFT JOIN (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS missing_rows FROM missing GROUP BY 1) m USING (event_date)
