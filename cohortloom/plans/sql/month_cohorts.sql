-- uses: customer_lines
SELECT upload_seq, row_seq, brand_id, customer_email, first_purchase_day, month_cohort AS cohort FROM customer_lines
