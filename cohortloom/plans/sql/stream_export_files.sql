-- uses: scanned_lines as export_lines, sales
SELECT brand_id AS url, row_seq, order_id, day, customer_email, product_title, total_sales FROM sales
