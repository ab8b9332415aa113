-- Rows and error rows per hour of event time over all live-feed rows.
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, count(*) AS rows,
  count(*) FILTER (WHERE event_time IS NULL OR event_type IS NULL OR product_id IS NULL OR category_id IS NULL OR category_code IS NULL OR brand IS NULL OR price IS NULL OR isnan(price) OR user_id IS NULL OR user_session IS NULL) AS error_rows
FROM store_events_live GROUP BY 1
