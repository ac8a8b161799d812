-- uses: due_reports
WITH reports AS (
    SELECT
        request_id, received_at, brand_id, position,
        min(posted_at) FILTER (http_status BETWEEN 200 AND 399 AND posted_at >= received_at) AS delivered_at
    FROM due_reports LEFT JOIN delivery_log USING (request_id, report_type, cohort_type)
    GROUP BY ALL
)
SELECT
    request_id, brand_id,
    count(delivered_at)::INTEGER AS reports_delivered,
    if(reports_delivered = 6, max(delivered_at), NULL) AS completed_at,
    CASE
        WHEN reports_delivered = 0 THEN 'none'
        WHEN reports_delivered < 6 THEN 'partial'
        WHEN completed_at > received_at + INTERVAL 30 MINUTES THEN 'late'
        ELSE 'on_time'
    END AS status
FROM reports
GROUP BY request_id, received_at, brand_id
