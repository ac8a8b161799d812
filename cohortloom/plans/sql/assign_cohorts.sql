-- uses: customer_lines
SELECT
    upload_seq, row_seq, brand_id, customer_email, day, total_sales,
    month_cohort, product_cohort, months_since_first_purchase
FROM customer_lines
