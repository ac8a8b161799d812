-- uses: cohort_cells, cohort_sizes, report_kinds
WITH shown AS (
    SELECT
        brand_id, report_type, cohort_type, cohort, months_since_first_purchase,
        CASE report_type
            WHEN 'LTV' THEN avg_cumulative_total_spent
            WHEN 'Revenue' THEN total_sales
            ELSE repeat_purchase_rate
        END AS figure
    FROM cohort_cells JOIN report_kinds USING (cohort_type)
    WHERE report_type <> 'Repeat Purchase Rate' OR repeat_purchasers > 0
),
offsets AS (SELECT DISTINCT brand_id, report_type, cohort_type, months_since_first_purchase FROM shown)
SELECT
    brand_id, report_type, cohort_type, cohort, months_since_first_purchase, cohort_size,
    if(count(figure) OVER (PARTITION BY brand_id, report_type, cohort_type, cohort) > 0, coalesce(figure, 0), NULL)
        AS value
FROM cohort_sizes
JOIN report_kinds USING (cohort_type)
LEFT JOIN offsets USING (brand_id, report_type, cohort_type)
LEFT JOIN shown USING (brand_id, report_type, cohort_type, cohort, months_since_first_purchase)
