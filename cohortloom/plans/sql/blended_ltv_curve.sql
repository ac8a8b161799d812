-- uses: first_purchase, brand_ends, customer_lines
WITH ages AS (
    SELECT
        brand_id, customer_email,
        unnest(range(date_diff('month', first_purchase_day, end_date) + 1))::INTEGER AS months_since_first_purchase
    FROM first_purchase JOIN brand_ends USING (brand_id)
),
spends AS (
    SELECT
        brand_id, months_since_first_purchase,
        sum(coalesce(sum(total_sales), 0)) OVER (
            PARTITION BY brand_id, customer_email ORDER BY months_since_first_purchase
        ) AS spend
    FROM ages LEFT JOIN customer_lines USING (brand_id, customer_email, months_since_first_purchase)
    GROUP BY brand_id, customer_email, months_since_first_purchase
)
SELECT
    brand_id, months_since_first_purchase, count(*) AS customers, sum(spend) / count(*) AS ltv,
    stddev_samp(spend) / sqrt(count(*)) AS std_error
FROM spends
GROUP BY ALL
