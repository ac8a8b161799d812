-- uses: due_reports
SELECT
    request_id, position, brand_id, report_type, cohort_type,
    count(posted_at) AS attempts,
    max(posted_at) AS last_posted_at,
    last(http_status ORDER BY posted_at, http_status NULLS FIRST) AS last_status,
    position = min(position) OVER (PARTITION BY request_id) AS resume_here
FROM due_reports LEFT JOIN (SELECT DISTINCT * FROM delivery_log) USING (request_id, report_type, cohort_type)
GROUP BY request_id, position, brand_id, report_type, cohort_type
HAVING count(*) FILTER (http_status BETWEEN 200 AND 399) = 0
