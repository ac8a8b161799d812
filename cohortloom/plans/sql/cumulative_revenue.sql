-- uses: cohort_cells
SELECT brand_id, cohort_type, cohort, months_since_first_purchase, cumulative_total_spent FROM cohort_cells
