-- uses: lines_by_load as export_lines, cohort_cells
SELECT * REPLACE (brand_id[2:] AS brand_id), brand_id[1]::INTEGER AS load FROM cohort_cells
