-- uses: cohort_cells
SELECT brand_id, cohort, months_since_first_purchase, cohort_size, repeat_purchasers, repeat_purchase_rate
FROM cohort_cells
WHERE cohort_type = 'Month'
