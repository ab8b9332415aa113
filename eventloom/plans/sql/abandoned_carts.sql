-- Session and product pairs carted and never purchased in that session.
SELECT user_session, product_id, min(user_id) FILTER (WHERE event_type = 'cart') AS user_id,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  max(event_time) FILTER (WHERE event_type = 'cart') AS last_cart_time
FROM (SELECT DISTINCT * FROM store_events) WHERE user_session IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE event_type = 'cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0
