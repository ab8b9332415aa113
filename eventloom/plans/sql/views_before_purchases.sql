-- The views since the last purchase of the same product by the same user, for every purchase.
WITH d AS (SELECT DISTINCT * FROM market_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT DISTINCT user_id, product_id, event_time AS purchased_at FROM d WHERE event_type = 'purchase'),
q AS (SELECT *, lag(purchased_at) OVER (PARTITION BY user_id, product_id ORDER BY purchased_at) AS before FROM p)
SELECT q.user_id, q.product_id, q.purchased_at, count(v.event_time) AS views, count(DISTINCT v.user_session) AS sessions, min(v.event_time) AS first_view
FROM q LEFT JOIN (SELECT * FROM d WHERE event_type = 'view') v ON v.user_id = q.user_id AND v.product_id = q.product_id AND v.event_time <= q.purchased_at AND (q.before IS NULL OR v.event_time > q.before)
GROUP BY q.user_id, q.product_id, q.purchased_at
