-- Purchases, spend and first and last purchase per user.
SELECT user_id, count(*) AS purchases,
  coalesce(sum(price) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)), 0) AS spend,
  min(event_time) AS first_purchase, max(event_time) AS last_purchase
FROM (SELECT DISTINCT * FROM store_events) WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY 1
