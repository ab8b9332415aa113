-- Viewing, carting and purchasing sessions per main category.
WITH s AS (
  SELECT NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category,
    count(DISTINCT CASE WHEN event_type = 'view' THEN user_session END) AS view_sessions,
    count(DISTINCT CASE WHEN event_type = 'cart' THEN user_session END) AS cart_sessions,
    count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_session END) AS purchase_sessions
  FROM (SELECT DISTINCT * FROM store_events) WHERE user_session IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN view_sessions > 0 THEN purchase_sessions / view_sessions END AS conversion FROM s
