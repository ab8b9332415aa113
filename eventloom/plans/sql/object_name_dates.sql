-- The first date-like substring of each object name, read as a date when it is one.
SELECT object_name,
  CAST(try_strptime(NULLIF(regexp_extract(object_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d') AS DATE) AS object_date
FROM cache_objects
