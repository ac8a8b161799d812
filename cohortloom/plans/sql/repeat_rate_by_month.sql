-- uses: matrix_cells
SELECT brand_id, cohort, months_since_first_purchase, cohort_size, value AS repeat_purchase_rate
FROM matrix_cells
WHERE report_type = 'Repeat Purchase Rate' AND cohort_type = 'Month'
