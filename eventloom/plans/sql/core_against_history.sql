-- Per date, distinct history rows the core table lacks and stored rows without a history row.
WITH h AS (SELECT DISTINCT event_time, NULLIF(event_type, '') AS event_type, product_id, category_id, NULLIF(string_split(coalesce(NULLIF(category_code, ''), 'unknown.unknown.unknown'), '.')[1], '') AS main_category, NULLIF(string_split(coalesce(NULLIF(category_code, ''), 'unknown.unknown.unknown'), '.')[2], '') AS sub_category, NULLIF(string_split(coalesce(NULLIF(category_code, ''), 'unknown.unknown.unknown'), '.')[3], '') AS subsub_category, NULLIF(brand, '') AS brand, price, user_id, NULLIF(user_session, '') AS user_session FROM market_events),
due AS (SELECT * FROM h WHERE event_time <= TIMESTAMPTZ '2024-01-14 00:00:00+00'),
s AS (SELECT DISTINCT event_time, event_type, product_id, category_id, main_category, sub_category, subsub_category, brand, price, user_id, user_session FROM market_core),
c AS (SELECT event_time, 1 AS history, 0 AS missing, 0 AS stored, 0 AS unexplained FROM due
UNION ALL SELECT event_time, 0, 1, 0, 0 FROM (SELECT * FROM due EXCEPT SELECT * FROM s)
UNION ALL SELECT event_time, 0, 0, 1, 0 FROM s
UNION ALL SELECT event_time, 0, 0, 0, 1 FROM (SELECT * FROM s EXCEPT SELECT * FROM h))
SELECT CAST(event_time AS DATE) AS event_date, CAST(sum(history) AS BIGINT) AS history_rows, CAST(sum(missing) AS BIGINT) AS missing_rows, CAST(sum(stored) AS BIGINT) AS stored_rows, CAST(sum(unexplained) AS BIGINT) AS unexplained_rows FROM c GROUP BY ALL
