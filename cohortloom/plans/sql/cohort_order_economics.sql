-- uses: customer_orders
SELECT
    brand_id, cohort, months_since_first_purchase,
    count(*) AS orders, count(DISTINCT customer_email) AS buyers,
    sum(paid)::DOUBLE AS gross_sales, sum(refunded)::DOUBLE AS refunds,
    sum(value) / count(*) AS avg_order_value, median(value::DOUBLE) AS median_order_value
FROM customer_orders
GROUP BY ALL
