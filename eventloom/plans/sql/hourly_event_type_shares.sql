-- Rows per hour of day and event type, with the share of the hour.
WITH h AS (
  SELECT CAST(extract(hour FROM event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, event_type, count(*) AS events
  FROM (SELECT DISTINCT * FROM store_events) WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT *, events / sum(events) OVER (PARTITION BY hour) AS share FROM h
