-- One core row per live-feed row, copies and NULL times included.
SELECT event_time, event_type, product_id, category_id, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[1], '') AS main_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[2], '') AS sub_category, NULLIF(string_split(coalesce(category_code, 'unknown.unknown.unknown'), '.')[3], '') AS subsub_category, brand, price, user_id, user_session FROM store_events_live
