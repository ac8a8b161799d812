-- uses: matrix_cells
SELECT brand_id, cohort, months_since_first_purchase, cohort_size, value AS ltv
FROM matrix_cells
WHERE report_type = 'LTV' AND cohort_type = 'Month'
