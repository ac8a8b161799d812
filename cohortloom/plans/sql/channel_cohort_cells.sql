-- uses: channel_lines as cohort_lines, cohort_cells
SELECT * EXCLUDE (cohort_type) FROM cohort_cells
