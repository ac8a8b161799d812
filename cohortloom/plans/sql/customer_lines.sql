-- uses: prepare_sales
SELECT
    *,
    strftime(first_purchase_day, '%Y-%m') AS month_cohort,
    coalesce(first_product, 'nan') AS product_cohort,
    date_diff('month', first_purchase_day, day)::INTEGER AS months_since_first_purchase
FROM prepare_sales
WHERE customer_email IS NOT NULL
