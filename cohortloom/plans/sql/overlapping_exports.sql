-- uses: sales
WITH copies AS (
    SELECT
        *,
        (brand_id, order_id, day, customer_email, product_title, total_sales) AS line,
        row_number() OVER (PARTITION BY upload_seq, line) AS copy,
        count(*) OVER (PARTITION BY brand_id, upload_seq) AS export_size
    FROM sales
    WHERE order_id IS NOT NULL
)
SELECT
    a.brand_id, a.upload_seq AS upload_a, b.upload_seq AS upload_b,
    count(*) AS shared_lines,
    coalesce(sum(a.total_sales), 0)::DOUBLE AS shared_sales,
    min(a.day)::DATE AS first_date,
    max(a.day)::DATE AS last_date,
    count(*) / min(least(a.export_size, b.export_size)) AS containment
FROM copies a JOIN copies b ON a.line IS NOT DISTINCT FROM b.line AND a.copy = b.copy AND a.upload_seq < b.upload_seq
GROUP BY ALL
