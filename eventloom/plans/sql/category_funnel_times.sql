-- Median seconds from a session's first view to its first cart and purchase, per main category.
WITH r AS (SELECT NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category, user_session, event_type, event_time FROM store_events WHERE user_session IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT main_category, user_session, min(event_time) AS viewed FROM r WHERE event_type = 'view' GROUP BY ALL),
s AS (SELECT v.main_category, v.user_session, v.viewed, min(r.event_time) FILTER (WHERE r.event_type = 'cart') AS carted, min(r.event_time) FILTER (WHERE r.event_type = 'purchase') AS bought FROM v LEFT JOIN r ON r.main_category IS NOT DISTINCT FROM v.main_category AND r.user_session = v.user_session AND r.event_time >= v.viewed GROUP BY ALL)
SELECT main_category, count(*) AS view_sessions, count(carted) AS cart_sessions, count(bought) AS purchase_sessions, median(epoch_us(carted) - epoch_us(viewed)) / 1e6 AS seconds_to_cart, median(epoch_us(bought) - epoch_us(viewed)) / 1e6 AS seconds_to_purchase FROM s GROUP BY main_category
