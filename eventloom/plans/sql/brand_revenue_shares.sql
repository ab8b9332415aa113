-- Purchase revenue per brand and its share of the total.
WITH b AS (
  SELECT brand, count(*) AS purchases, sum(price) AS revenue FROM (SELECT DISTINCT * FROM store_events)
  WHERE event_type = 'purchase' AND price IS NOT NULL AND NOT isnan(price) GROUP BY 1
)
SELECT *, revenue / sum(revenue) OVER () AS share FROM b
