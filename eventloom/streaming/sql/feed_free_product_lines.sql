-- A report line per distinct zero-price live-feed row.
SELECT 'Product ID: ' || coalesce(CAST(product_id AS VARCHAR), 'None') || ' - Brand: ' || coalesce(brand, 'None') AS line
FROM (SELECT DISTINCT * FROM store_events_live) WHERE price = 0
