-- uses: cohort_cells
SELECT * EXCLUDE (cohort_type) FROM cohort_cells WHERE cohort_type = 'Month'
