-- Rows and error rows per day over distinct events.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS rows,
  count(*) FILTER (WHERE event_time IS NULL OR event_type IS NULL OR product_id IS NULL OR category_id IS NULL OR category_code IS NULL OR brand IS NULL OR price IS NULL OR isnan(price) OR user_id IS NULL OR user_session IS NULL) AS error_rows,
  error_rows / rows AS error_share
FROM (SELECT DISTINCT * FROM store_events) GROUP BY 1
