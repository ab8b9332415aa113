-- Sessions per user split after 30 minutes without events.
WITH t AS (
  SELECT user_id, event_time, count(*) AS n FROM (SELECT DISTINCT * FROM store_events)
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM t WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index FROM f
)
SELECT user_id, CAST(session_index AS INTEGER) AS session_index, min(event_time) AS session_start,
  max(event_time) AS session_end, sum(n) AS events
FROM n GROUP BY 1, 2
