-- One row per session over distinct events.
SELECT user_session, min(user_id) AS user_id, min(event_time) AS first_event, max(event_time) AS last_event,
  count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  coalesce(sum(price) FILTER (WHERE event_type = 'purchase' AND price IS NOT NULL AND NOT isnan(price)), 0) AS revenue
FROM (SELECT DISTINCT * FROM store_events) WHERE user_session IS NOT NULL GROUP BY 1
