-- uses: typed_lines
SELECT *
FROM typed_lines
WHERE day IS NOT NULL AND NOT (total_sales IS NOT DISTINCT FROM 0 AND product_title IS NULL)
