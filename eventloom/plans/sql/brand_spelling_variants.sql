-- Brands stored under several spellings that differ only in case or outer white space.
WITH b AS (
  SELECT brand, lower(regexp_replace(brand, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS normalized_brand, count(*) AS n
  FROM store_events WHERE brand IS NOT NULL GROUP BY 1
)
SELECT normalized_brand, list_sort(list(brand)) AS variants, sum(n) AS rows
FROM b GROUP BY 1 HAVING count(*) >= 2
