-- uses: requested_names as brands, validate_requests, select_uploads
SELECT
    request_id, brand_name, received_at,
    count(*) FILTER (uploaded_at <= received_at) AS uploads_seen,
    count(*) FILTER (uploaded_at > received_at) AS uploads_since,
    last(upload_seq ORDER BY uploaded_at, upload_seq) FILTER (uploaded_at <= received_at) AS latest_upload_seq,
    max(uploaded_at) FILTER (uploaded_at <= received_at) AS latest_uploaded_at,
    min(uploaded_at) FILTER (uploaded_at > received_at) AS stale_at
FROM validate_requests
LEFT JOIN select_uploads ON select_uploads.brand_id = brand_name
LEFT JOIN uploads USING (upload_seq)
WHERE valid
GROUP BY request_id, brand_name, received_at
