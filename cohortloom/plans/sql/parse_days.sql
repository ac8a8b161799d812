-- uses: typed_lines
SELECT upload_seq, row_seq, raw.day AS as_written, typed.day
FROM export_lines raw JOIN typed_lines typed USING (upload_seq, row_seq)
WHERE typed.day IS NOT NULL
