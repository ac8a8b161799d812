SELECT * FROM export_lines WHERE left(sha256(customer_email), 1) IN ('0', '1')
