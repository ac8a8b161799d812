-- uses: default_brand as brands, uploaded_lines as export_lines, matrix_cells, report_manifest
SELECT matrix_cells.*, file_name, start_date, end_date
FROM matrix_cells JOIN report_manifest USING (brand_id, report_type, cohort_type)
