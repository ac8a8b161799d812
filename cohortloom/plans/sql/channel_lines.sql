-- uses: sales, customer_lines
WITH channels AS (
    SELECT
        brand_id, customer_email,
        first(channel ORDER BY day, product_title DESC NULLS LAST, upload_seq, row_seq) AS channel
    FROM sales
    WHERE channel IS NOT NULL
    GROUP BY brand_id, customer_email
)
SELECT *, 'channel' AS cohort_type, coalesce(channel, 'nan') AS cohort
FROM customer_lines LEFT JOIN channels USING (brand_id, customer_email)
