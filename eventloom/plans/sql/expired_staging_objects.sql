-- Staging objects with their name date, expired when 0 or more days old on 2024-01-15.
WITH dated AS (
  SELECT object_name,
    CAST(try_strptime(NULLIF(regexp_extract(object_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d') AS DATE) AS object_date
  FROM cache_objects
)
SELECT object_name, object_date, coalesce(DATE '2024-01-15' - object_date >= 0, false) AS expired FROM dated
