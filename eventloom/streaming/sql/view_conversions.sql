WITH rows_on_time AS (
    SELECT DISTINCT user_id, product_id, event_time, event_type FROM feed_batches
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
        AND arrived_at <= event_time + INTERVAL 48 HOURS
)
SELECT v.user_id, v.product_id, v.event_time AS viewed_at, min(p.event_time) AS purchased_at
FROM rows_on_time v JOIN rows_on_time p
    ON v.user_id = p.user_id AND v.product_id = p.product_id
    AND p.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 24 HOURS
WHERE v.event_type = 'view' AND p.event_type = 'purchase'
GROUP BY ALL
