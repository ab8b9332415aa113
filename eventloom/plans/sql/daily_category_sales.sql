-- Purchases and revenue per day and main category over distinct events.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category, count(*) AS purchases,
  sum(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS revenue
FROM (SELECT DISTINCT * FROM store_events) WHERE event_type = 'purchase' AND event_time IS NOT NULL GROUP BY 1, 2
