-- uses: customer_lines
SELECT
    brand_id, customer_email, order_id, month_cohort AS cohort,
    min(day) AS day,
    min(months_since_first_purchase) AS months_since_first_purchase,
    max(product_title) AS product_title,
    coalesce(sum(total_sales), 0) AS value,
    coalesce(sum(total_sales) FILTER (total_sales > 0), 0) AS paid,
    coalesce(sum(total_sales) FILTER (total_sales < 0), 0) AS refunded
FROM customer_lines
WHERE order_id IS NOT NULL
GROUP BY ALL
