-- Distinct rows and stored rows per number of copies.
WITH c AS (SELECT count(*) AS copies FROM store_events GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session)
SELECT copies, count(*) AS distinct_rows, copies * count(*) AS stored_rows FROM c GROUP BY 1
