-- Rows, products and category ids per three-level category path.
SELECT NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category,
  NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[2], '') AS sub_category,
  NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[3], '') AS subsub_category,
  count(*) AS events, count(DISTINCT product_id) AS products, count(DISTINCT category_id) AS category_ids
FROM (SELECT DISTINCT * FROM store_events) GROUP BY 1, 2, 3
