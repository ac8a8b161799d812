-- uses: customer_lines, first_purchase, brand_ends
WITH products AS (
    SELECT
        brand_id, own.first_product,
        count(DISTINCT customer_email) AS customers,
        coalesce(sum(total_sales), 0) / customers AS ltv_12m,
        count(DISTINCT customer_email) FILTER (is_repeat_purchase) / customers AS repeat_rate_12m
    FROM customer_lines JOIN first_purchase own USING (brand_id, customer_email) JOIN brand_ends USING (brand_id)
    WHERE own.first_product IS NOT NULL
        AND date_diff('month', own.first_purchase_day, end_date) >= 12
        AND months_since_first_purchase < 12
    GROUP BY brand_id, own.first_product
    HAVING customers >= 5
)
SELECT
    brand_id,
    (row_number() OVER (PARTITION BY brand_id ORDER BY round(ltv_12m, 10) DESC, first_product))::INTEGER AS position,
    first_product, customers, ltv_12m, repeat_rate_12m
FROM products
QUALIFY position <= 10
