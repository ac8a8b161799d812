-- uses: corrected_sales as sales, first_purchase as fill_first_product, cohort_cells
SELECT * FROM cohort_cells
