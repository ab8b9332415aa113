-- Distinct users, sessions and rows per day.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions, count(*) AS events
FROM (SELECT DISTINCT * FROM store_events) WHERE event_time IS NOT NULL GROUP BY 1
