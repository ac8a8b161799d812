-- uses: customer_lines
SELECT *, 'Month' AS cohort_type, month_cohort AS cohort FROM customer_lines
UNION ALL
SELECT *, 'First Product Purchased', product_cohort FROM customer_lines
