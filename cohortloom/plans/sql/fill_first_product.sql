-- uses: first_purchase
WITH neighbours AS (
    SELECT
        *,
        if(first_product IS NULL, NULL, {'email': customer_email, 'product': first_product}) AS own,
        lag(own IGNORE NULLS) OVER by_email AS earlier,
        lead(own IGNORE NULLS) OVER by_email AS later
    FROM first_purchase
    WINDOW by_email AS (PARTITION BY brand_id ORDER BY customer_email)
)
SELECT
    brand_id, customer_email,
    coalesce(own.product, earlier.product, later.product) AS first_product,
    CASE
        WHEN own IS NOT NULL THEN 'own'
        WHEN earlier IS NOT NULL THEN 'earlier'
        WHEN later IS NOT NULL THEN 'later'
        ELSE 'none'
    END AS source,
    if(own IS NULL, coalesce(earlier.email, later.email), NULL) AS donor_email
FROM neighbours
