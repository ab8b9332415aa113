WITH stored AS (
    SELECT 'core_store' AS table_name, user_id, user_session FROM core_store
    UNION ALL SELECT 'store_events', user_id, user_session FROM store_events
    UNION ALL SELECT 'store_events_live', user_id, user_session FROM store_events_live
), theirs AS (
    SELECT DISTINCT user_session FROM stored WHERE user_id IN (499999999, 500000000) AND user_session IS NOT NULL
), marked AS (
    SELECT table_name, coalesce(user_id IN (499999999, 500000000), false)
        OR user_id IS NULL AND s.user_session IS NOT NULL AND s.user_session IN (SELECT user_session FROM theirs) AS erased
    FROM stored s
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (erased) AS erased_rows, count(*) FILTER (NOT erased) AS rows_after
FROM marked GROUP BY 1
