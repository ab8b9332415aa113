-- Users per first-activity week and later active week.
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week FROM store_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users
FROM a JOIN c USING (user_id) GROUP BY 1, 2
