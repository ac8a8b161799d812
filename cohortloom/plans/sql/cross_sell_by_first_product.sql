-- uses: first_purchase, customer_lines
WITH used AS (
    SELECT
        brand_id, customer_email, first_product,
        count(*) OVER (PARTITION BY brand_id, first_product) AS cohort_size,
        count(*) OVER (PARTITION BY brand_id) AS brand_size
    FROM first_purchase
    WHERE first_product IS NOT NULL
)
SELECT
    brand_id, used.first_product, product_title AS next_product, cohort_size,
    count(DISTINCT customer_email) AS buyers,
    buyers / cohort_size AS attach_rate,
    attach_rate / (sum(buyers) OVER (PARTITION BY brand_id, product_title) / brand_size) AS lift
FROM used JOIN customer_lines USING (brand_id, customer_email)
WHERE is_repeat_purchase AND product_title IS NOT NULL AND total_sales > 0
GROUP BY brand_id, used.first_product, product_title, cohort_size, brand_size
