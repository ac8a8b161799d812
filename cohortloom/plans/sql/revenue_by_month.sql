-- uses: matrix_cells
SELECT brand_id, cohort, months_since_first_purchase, cohort_size, value AS revenue
FROM matrix_cells
WHERE report_type = 'Revenue' AND cohort_type = 'Month'
