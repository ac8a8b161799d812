-- uses: sampled_lines as export_lines, cohort_cells
SELECT
    brand_id, cohort, months_since_first_purchase,
    cohort_size AS sampled_customers, 8 * cohort_size AS estimated_cohort_size,
    8 * total_sales AS estimated_revenue, avg_cumulative_total_spent AS ltv
FROM cohort_cells
WHERE cohort_type = 'Month'
