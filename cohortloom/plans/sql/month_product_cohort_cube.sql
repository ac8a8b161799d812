-- uses: customer_totals
SELECT
    brand_id,
    ['month_product', 'month', 'product', 'brand'][grouping(month_cohort, product_cohort) + 1] AS level,
    month_cohort, product_cohort,
    count(*) AS customers, count(repeat_date) AS repeaters, sum(spend)::DOUBLE AS total_sales,
    total_sales / customers AS ltv, repeaters / customers AS repeat_rate
FROM customer_totals
GROUP BY brand_id, CUBE (month_cohort, product_cohort)
