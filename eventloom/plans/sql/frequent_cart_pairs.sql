-- Product pairs carted in the same session in at least 2 baskets and 0.05 % of baskets.
WITH c AS (
  SELECT DISTINCT user_session, product_id FROM store_events
  WHERE event_type = 'cart' AND user_session IS NOT NULL AND product_id IS NOT NULL
), s AS (SELECT count(DISTINCT user_session) AS n FROM c),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM c a JOIN c b ON a.user_session = b.user_session AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, baskets, baskets / s.n AS support FROM p, s
WHERE baskets >= 2 AND baskets >= 0.0005 * s.n
