-- Staging objects under the five historic table prefixes.
SELECT object_name, size_bytes FROM cache_objects
WHERE starts_with(object_name, 'h_core_data.csv') OR starts_with(object_name, 'h_extracted_data.csv')
   OR starts_with(object_name, 'h_revenue_data.csv') OR starts_with(object_name, 'h_free_product_data.csv')
   OR starts_with(object_name, 'h_error_values.csv')
