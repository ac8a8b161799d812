-- uses: landed_lines as export_lines, upload_quality_profile
SELECT brand_id, upload_seq, added_in_run, n_lines, n_clean, total_sales
FROM upload_quality_profile
JOIN (SELECT DISTINCT brand_id, upload_seq, added_in_run FROM export_lines) USING (brand_id, upload_seq)
