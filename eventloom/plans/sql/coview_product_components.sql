-- Each viewed product with the smallest product id reachable through shared view sessions.
WITH RECURSIVE v AS (
  SELECT DISTINCT user_session, product_id FROM store_events
  WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL
), e AS (
  SELECT DISTINCT a.product_id AS x, b.product_id AS y FROM v a JOIN v b ON a.user_session = b.user_session
), reach(src, dst) AS (
  SELECT x, y FROM e
  UNION
  SELECT r.src, e.y FROM reach r JOIN e ON r.dst = e.x
)
SELECT src AS product_id, min(dst) AS component_id FROM reach GROUP BY src
