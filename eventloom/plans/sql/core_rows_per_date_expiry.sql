-- Stored core rows per event date, expired when 30 or more days old on 2024-01-15.
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS rows,
  coalesce(DATE '2024-01-15' - CAST(event_time AT TIME ZONE 'UTC' AS DATE) >= 30, false) AS expired
FROM core_store GROUP BY 1
