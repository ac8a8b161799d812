-- uses: customer_lines
SELECT brand_id, month_cohort AS cohort, months_since_first_purchase, sum(total_sales) AS amount
FROM customer_lines
GROUP BY ALL
