-- uses: customer_totals
WITH placed AS (
    SELECT
        brand_id, spend,
        (1 + 10 * (row_number() OVER (brand ORDER BY spend DESC, customer_email) - 1) // count(*) OVER brand)::INTEGER
            AS decile,
        nullif(sum(spend) OVER brand, 0) AS brand_spend
    FROM customer_totals
    WINDOW brand AS (PARTITION BY brand_id)
)
SELECT
    brand_id, decile, count(*) AS customers,
    sum(spend)::DOUBLE AS total_sales, min(spend)::DOUBLE AS min_spend, max(spend)::DOUBLE AS max_spend,
    sum(spend) / brand_spend AS revenue_share,
    sum(sum(spend)) OVER (PARTITION BY brand_id ORDER BY decile) / brand_spend AS cumulative_share
FROM placed
GROUP BY brand_id, decile, brand_spend
