-- uses: cohort_cells
SELECT brand_id, cohort_type, cohort, months_since_first_purchase, repeat_purchasers
FROM cohort_cells
WHERE repeat_purchasers > 0
