-- The ML rows without NULL main_category or product_id.
SELECT DISTINCT * FROM core_store WHERE NOT coalesce(regexp_matches(main_category, '^\s*[nN][aA][nN]\s*$'), false) AND main_category IS NOT NULL AND product_id IS NOT NULL
