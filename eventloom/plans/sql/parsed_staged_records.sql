-- Well-formed staged CSV records typed into the event columns; malformed lines are left out.
WITH lines AS (
  SELECT object_name, line_no, regexp_matches(line, '^(?:"(?:[^"\\]|\\"|\\[^"])*"|[^,"]*),(?:"(?:[^"\\]|\\"|\\[^"])*"|[^,"]*),(?:"(?:[^"\\]|\\"|\\[^"])*"|[^,"]*),(?:"(?:[^"\\]|\\"|\\[^"])*"|[^,"]*),(?:"(?:[^"\\]|\\"|\\[^"])*"|[^,"]*),(?:"(?:[^"\\]|\\"|\\[^"])*"|[^,"]*),(?:"(?:[^"\\]|\\"|\\[^"])*"|[^,"]*),(?:"(?:[^"\\]|\\"|\\[^"])*"|[^,"]*),(?:"(?:[^"\\]|\\"|\\[^"])*"|[^,"]*)$') AS shaped,
    regexp_extract_all(',' || line, ',("(?:[^"\\]|\\"|\\[^"])*"|[^,"]*)', 1) AS tokens
  FROM staged_lines WHERE line_no > 0
), fields AS (
  SELECT object_name, line_no, shaped,
    NULLIF(CASE WHEN starts_with(tokens[1], '"') THEN replace(tokens[1][2:-2], '\"', '"') ELSE tokens[1] END, '') AS t_event_time,
    NULLIF(CASE WHEN starts_with(tokens[2], '"') THEN replace(tokens[2][2:-2], '\"', '"') ELSE tokens[2] END, '') AS t_event_type,
    NULLIF(CASE WHEN starts_with(tokens[3], '"') THEN replace(tokens[3][2:-2], '\"', '"') ELSE tokens[3] END, '') AS t_product_id,
    NULLIF(CASE WHEN starts_with(tokens[4], '"') THEN replace(tokens[4][2:-2], '\"', '"') ELSE tokens[4] END, '') AS t_category_id,
    NULLIF(CASE WHEN starts_with(tokens[5], '"') THEN replace(tokens[5][2:-2], '\"', '"') ELSE tokens[5] END, '') AS t_category_code,
    NULLIF(CASE WHEN starts_with(tokens[6], '"') THEN replace(tokens[6][2:-2], '\"', '"') ELSE tokens[6] END, '') AS t_brand,
    NULLIF(CASE WHEN starts_with(tokens[7], '"') THEN replace(tokens[7][2:-2], '\"', '"') ELSE tokens[7] END, '') AS t_price,
    NULLIF(CASE WHEN starts_with(tokens[8], '"') THEN replace(tokens[8][2:-2], '\"', '"') ELSE tokens[8] END, '') AS t_user_id,
    NULLIF(CASE WHEN starts_with(tokens[9], '"') THEN replace(tokens[9][2:-2], '\"', '"') ELSE tokens[9] END, '') AS t_user_session
  FROM lines
), typed AS (
  SELECT object_name, line_no, shaped,
    CASE WHEN regexp_matches(t_event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$') THEN TRY_CAST(t_event_time AS TIMESTAMPTZ) END AS event_time, t_event_time,
    t_event_type AS event_type,
    CASE WHEN regexp_matches(t_product_id, '^[+-]?[0-9]+$') THEN TRY_CAST(t_product_id AS BIGINT) END AS product_id, t_product_id,
    CASE WHEN regexp_matches(t_category_id, '^[+-]?[0-9]+$') THEN TRY_CAST(t_category_id AS BIGINT) END AS category_id, t_category_id,
    t_category_code AS category_code, t_brand AS brand,
    CASE WHEN regexp_matches(t_price, '^(NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$') THEN TRY_CAST(t_price AS DOUBLE) END AS price, t_price,
    CASE WHEN regexp_matches(t_user_id, '^[+-]?[0-9]+$') THEN TRY_CAST(t_user_id AS BIGINT) END AS user_id, t_user_id,
    t_user_session AS user_session
  FROM fields
)
SELECT object_name, line_no, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM typed
WHERE shaped
  AND (t_event_time IS NULL OR event_time IS NOT NULL)
  AND (t_product_id IS NULL OR product_id IS NOT NULL)
  AND (t_category_id IS NULL OR category_id IS NOT NULL)
  AND (t_price IS NULL OR price IS NOT NULL)
  AND (t_user_id IS NULL OR user_id IS NOT NULL)
