-- Each distinct category path with its three levels.
SELECT category_code,
  NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category,
  NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[2], '') AS sub_category,
  NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[3], '') AS subsub_category
FROM (SELECT DISTINCT category_code FROM store_events)
