-- uses: typed_lines
SELECT upload_seq, row_seq, product_title, total_sales
FROM typed_lines
WHERE total_sales IS DISTINCT FROM 0 OR product_title IS NOT NULL
