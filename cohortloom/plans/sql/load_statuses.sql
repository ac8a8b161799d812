-- uses: select_uploads, file_shapes
SELECT
    brand_id,
    CASE
        WHEN count(upload_seq) = 0 THEN 'no_uploads'
        WHEN bool_or(url IS NULL) THEN 'no_attachment'
        WHEN bool_or(status IS DISTINCT FROM 'ok') THEN 'unreadable_file'
        WHEN NOT list_has_all(
            flatten(list(header)), ['order_id', 'day', 'customer_email', 'product_title', 'total_sales']
        ) THEN 'missing_column'
        ELSE 'success'
    END AS load_status
FROM brands LEFT JOIN select_uploads USING (brand_id) LEFT JOIN file_shapes USING (url)
GROUP BY brand_id
