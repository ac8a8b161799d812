-- uses: typed_lines, assign_cohorts
SELECT
    line.upload_seq, line.row_seq, line.brand_id, line.order_id, line.day,
    if(pseudonym IS NULL, line.customer_email, NULL) AS customer_email,
    line.product_title, line.total_sales,
    if(pseudonym IS NULL, line.note, NULL) AS note,
    pseudonym, product_cohort, expired_in_run
FROM export_lines AS line
LEFT JOIN (
    SELECT
        brand_id, customer_email,
        first('expired:' || upload_seq || ':' || row_seq ORDER BY upload_seq, row_seq) AS pseudonym,
        if(max(coalesce(day, landed_at)) < '2022-01-01', 1, 2) AS expired_in_run
    FROM typed_lines
    GROUP BY brand_id, customer_email
    HAVING max(coalesce(day, landed_at)) < '2023-01-01'
) USING (brand_id, customer_email)
LEFT JOIN assign_cohorts USING (upload_seq, row_seq)
