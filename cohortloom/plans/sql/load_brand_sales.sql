-- uses: select_uploads, load_statuses, csv_scan
SELECT brand_id, upload_seq, row_seq, order_id, day, customer_email, product_title, total_sales
FROM load_statuses JOIN select_uploads USING (brand_id) JOIN csv_scan USING (url)
WHERE load_status = 'success'
