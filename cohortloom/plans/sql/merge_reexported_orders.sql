-- uses: typed_lines
SELECT upload_seq, row_seq, brand_id, landed_at, order_id, day, customer_email, product_title, total_sales
FROM typed_lines
WHERE day IS NOT NULL AND NOT (total_sales IS NOT DISTINCT FROM 0 AND product_title IS NULL)
QUALIFY
    order_id IS NULL
    OR rank() OVER (PARTITION BY brand_id, order_id, day::DATE ORDER BY landed_at DESC, upload_seq DESC) = 1
