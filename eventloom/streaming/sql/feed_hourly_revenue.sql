-- Purchases and revenue per hour of event time over distinct live-feed rows.
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
  (date_trunc('hour', event_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
  count(*) AS purchases,
  coalesce(sum(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)), 0) AS revenue
FROM (SELECT DISTINCT * FROM store_events_live) WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1, 2
