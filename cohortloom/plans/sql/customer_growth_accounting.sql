-- uses: first_purchase, brand_ends, customer_lines
WITH calendar AS (
    SELECT
        brand_id, customer_email,
        unnest(generate_series(date_trunc('month', first_purchase_day), end_date, INTERVAL 1 MONTH))::DATE
            AS purchase_month
    FROM first_purchase JOIN brand_ends USING (brand_id)
),
activity AS (
    SELECT
        brand_id, purchase_month,
        count(day) > 0 AS is_active,
        lag(is_active) OVER (PARTITION BY brand_id, customer_email ORDER BY purchase_month) AS was_active
    FROM calendar LEFT JOIN customer_lines USING (brand_id, customer_email, purchase_month)
    GROUP BY brand_id, customer_email, purchase_month
)
SELECT
    brand_id, purchase_month,
    count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (was_active IS NULL) AS new_customers,
    count(*) FILTER (is_active AND was_active) AS retained,
    count(*) FILTER (is_active AND NOT was_active) AS reactivated,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM activity
GROUP BY ALL
