-- uses: typed_lines, missing_tokens
WITH checked AS (
    SELECT
        upload_seq, row_seq, raw.brand_id,
        raw.order_id, raw.day, raw.customer_email, raw.product_title, raw.total_sales,
        [
            if(typed.total_sales = 0 AND typed.product_title IS NULL, 'empty_line', NULL),
            if(coalesce(raw.day, '') IN (FROM missing_tokens), 'missing_day', NULL),
            if(raw.day NOT IN (FROM missing_tokens) AND typed.day IS NULL, 'invalid_day', NULL),
            if(raw.total_sales NOT IN (FROM missing_tokens) AND typed.total_sales IS NULL, 'invalid_amount', NULL),
            if(typed.customer_email IS NULL, 'anonymous', NULL)
        ] AS findings
    FROM export_lines raw JOIN typed_lines typed USING (upload_seq, row_seq)
)
SELECT
    * EXCLUDE (findings),
    list_filter(findings, lambda reason: reason IS NOT NULL) AS reasons,
    list_count(findings[1:3]) > 0 AS dropped
FROM checked
WHERE list_count(findings) > 0
