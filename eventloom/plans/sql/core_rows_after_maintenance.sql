-- Rows of the core table per date before and after expired dates and surplus copies go.
WITH b AS (SELECT CAST(event_time AS DATE) AS d, count(*) AS n FROM core_store GROUP BY ALL),
a AS (SELECT CAST(event_time AS DATE) AS d, count(*) AS n FROM (SELECT DISTINCT * FROM core_store) GROUP BY ALL),
j AS (SELECT b.d, b.n AS stored, a.n AS kept, coalesce(DATE '2024-01-15' - b.d >= 30, false) AS expired FROM b JOIN a ON a.d IS NOT DISTINCT FROM b.d)
SELECT d AS event_date, stored AS rows_before, CASE WHEN expired THEN stored ELSE 0 END AS expired_rows, CASE WHEN expired THEN 0 ELSE stored - kept END AS copies_removed, CASE WHEN expired THEN 0 ELSE kept END AS rows_after FROM j
