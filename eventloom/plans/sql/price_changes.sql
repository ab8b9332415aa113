-- Every change of a product's price over time.
WITH r AS (
  SELECT DISTINCT product_id, event_time, price + 0.0 AS price FROM (SELECT DISTINCT * FROM store_events)
  WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
), l AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time, price) AS old_price FROM r)
SELECT product_id, event_time AS changed_at, price AS new_price, old_price FROM l
WHERE old_price IS NOT NULL AND price <> old_price
