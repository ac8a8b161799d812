-- uses: sales
SELECT DISTINCT brand_id, order_id, day, customer_email, product_title, total_sales FROM sales
