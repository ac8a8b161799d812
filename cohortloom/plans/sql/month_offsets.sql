-- uses: customer_lines
SELECT upload_seq, row_seq, day, first_purchase_day, months_since_first_purchase FROM customer_lines
