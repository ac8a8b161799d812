-- uses: typed_lines
SELECT upload_seq, row_seq, raw.total_sales AS as_written, typed.total_sales
FROM export_lines raw JOIN typed_lines typed USING (upload_seq, row_seq)
