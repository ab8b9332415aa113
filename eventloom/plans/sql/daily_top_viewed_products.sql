-- The ten most viewed products per day.
WITH v AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, product_id, count(*) AS views FROM (SELECT DISTINCT * FROM store_events)
  WHERE event_type = 'view' AND product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, product_id) AS rank FROM v)
SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, views FROM r WHERE rank <= 10
