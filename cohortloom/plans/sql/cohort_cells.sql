-- uses: cohort_lines, cohort_sizes
WITH cells AS (
    SELECT
        brand_id, cohort_type, cohort, months_since_first_purchase,
        coalesce(sum(total_sales), 0) AS revenue,
        count(DISTINCT customer_email) FILTER (is_repeat_purchase) AS repeat_purchasers
    FROM cohort_lines
    GROUP BY ALL
)
SELECT
    brand_id, cohort_type, cohort, months_since_first_purchase, cohort_size,
    revenue::DOUBLE AS total_sales,
    (sum(revenue) OVER (PARTITION BY brand_id, cohort_type, cohort ORDER BY months_since_first_purchase))::DOUBLE
        AS cumulative_total_spent,
    cumulative_total_spent / cohort_size AS avg_cumulative_total_spent,
    repeat_purchasers,
    repeat_purchasers / cohort_size AS repeat_purchase_rate
FROM cells JOIN cohort_sizes USING (brand_id, cohort_type, cohort)
