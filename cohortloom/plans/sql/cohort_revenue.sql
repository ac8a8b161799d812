-- uses: cohort_cells
SELECT brand_id, cohort_type, cohort, months_since_first_purchase, total_sales FROM cohort_cells
