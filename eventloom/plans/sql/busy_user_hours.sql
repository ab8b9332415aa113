-- User hours with more than 300 distinct rows.
SELECT user_id, date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS events
FROM (SELECT DISTINCT * FROM store_events) WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 300
