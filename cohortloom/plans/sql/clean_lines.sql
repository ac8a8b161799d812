-- uses: sales
SELECT upload_seq, row_seq, brand_id, order_id, day, customer_email, product_title, total_sales FROM sales
