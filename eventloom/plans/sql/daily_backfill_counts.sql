-- Per run date from 2024-01-09 to 2024-01-15: distinct extract rows and the core rows the
-- load appends. Daily windows are disjoint, so a date's new rows are those of its own
-- core batch that the stored core table lacks.
WITH extract AS (
  SELECT DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE) + 1 AS run_date,
    event_time, NULLIF(event_type, '') AS event_type, product_id, category_id,
    NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price, user_id,
    NULLIF(user_session, '') AS user_session
  FROM store_events_live
  WHERE event_time >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-01-15 00:00:00+00'
), core AS (SELECT run_date, event_time, event_type, product_id, category_id, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[2], '') AS sub_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[3], '') AS subsub_category, brand, price, user_id, user_session FROM extract),
added AS (
  SELECT run_date, count(*) AS n FROM (
    SELECT DISTINCT * FROM core c
    WHERE NOT EXISTS (SELECT 1 FROM core_store s WHERE
      s.event_time IS NOT DISTINCT FROM c.event_time AND s.event_type IS NOT DISTINCT FROM c.event_type AND
      s.product_id IS NOT DISTINCT FROM c.product_id AND s.category_id IS NOT DISTINCT FROM c.category_id AND
      s.main_category IS NOT DISTINCT FROM c.main_category AND s.sub_category IS NOT DISTINCT FROM c.sub_category AND
      s.subsub_category IS NOT DISTINCT FROM c.subsub_category AND s.brand IS NOT DISTINCT FROM c.brand AND
      s.price IS NOT DISTINCT FROM c.price AND s.user_id IS NOT DISTINCT FROM c.user_id AND
      s.user_session IS NOT DISTINCT FROM c.user_session)
  ) GROUP BY run_date
), days AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2024-01-09', DATE '2024-01-16', INTERVAL 1 DAY) t(d))
SELECT days.run_date, (SELECT count(*) FROM extract e WHERE e.run_date = days.run_date) AS rows_extracted,
       coalesce(added.n, 0) AS rows_added
FROM days LEFT JOIN added ON added.run_date = days.run_date
