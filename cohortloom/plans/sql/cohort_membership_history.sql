-- uses: sales
WITH states AS (
    SELECT
        brand_id, customer_email, valid_from,
        strftime(min(day), '%Y-%m') AS month_cohort,
        first(product_title ORDER BY day, product_title DESC) FILTER (product_title IS NOT NULL) AS first_product
    FROM (SELECT DISTINCT brand_id, customer_email, landed_at AS valid_from FROM sales)
    JOIN sales USING (brand_id, customer_email)
    WHERE landed_at <= valid_from
    GROUP BY brand_id, customer_email, valid_from
),
changes AS (
    FROM states
    QUALIFY (month_cohort, first_product) IS DISTINCT FROM lag((month_cohort, first_product)) OVER (
        PARTITION BY brand_id, customer_email ORDER BY valid_from
    )
)
SELECT
    brand_id, customer_email, (row_number() OVER in_order)::INTEGER AS version,
    month_cohort, first_product, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY brand_id, customer_email ORDER BY valid_from)
