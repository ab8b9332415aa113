-- Stored core rows whose main_category does not read as NaN.
SELECT * FROM core_store WHERE NOT coalesce(regexp_matches(main_category, '^\s*[nN][aA][nN]\s*$'), false)
