-- uses: csv_scan
SELECT *, url AS brand_id, 0 AS upload_seq, NULL::TIMESTAMP AS landed_at, NULL::VARCHAR AS channel FROM csv_scan
