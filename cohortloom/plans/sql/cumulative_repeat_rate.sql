-- uses: cohort_cells, cohort_lines
WITH conversions AS (
    SELECT
        brand_id, cohort_type, cohort, customer_email,
        min(months_since_first_purchase) AS months_since_first_purchase
    FROM cohort_lines
    WHERE is_repeat_purchase
    GROUP BY ALL
)
SELECT
    brand_id, cohort_type, cohort, months_since_first_purchase, cohort_size,
    count(customer_email) AS new_repeaters,
    (sum(new_repeaters) OVER (PARTITION BY brand_id, cohort_type, cohort ORDER BY months_since_first_purchase))::BIGINT
        AS repeaters_to_date,
    repeaters_to_date / cohort_size AS cumulative_rate
FROM cohort_cells LEFT JOIN conversions USING (brand_id, cohort_type, cohort, months_since_first_purchase)
GROUP BY brand_id, cohort_type, cohort, months_since_first_purchase, cohort_size
