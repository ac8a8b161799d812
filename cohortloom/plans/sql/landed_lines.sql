-- uses: select_uploads, csv_scan
SELECT *, 0 AS added_in_run FROM export_lines
UNION ALL BY NAME
SELECT brand_id, upload_seq, csv_scan.*, if(uploaded_at < '2024-07-01', 1, 2) AS added_in_run
FROM select_uploads
JOIN uploads USING (upload_seq)
JOIN csv_scan USING (url)
ANTI JOIN export_lines USING (brand_id, upload_seq)
