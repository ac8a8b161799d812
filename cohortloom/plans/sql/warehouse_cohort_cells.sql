-- uses: warehouse_lines as cohort_lines, cohort_cells
SELECT * EXCLUDE (brand_id, cohort_type) FROM cohort_cells
