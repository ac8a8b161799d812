-- uses: validate_requests, report_kinds
SELECT request_id, received_at, position::INTEGER AS position, brand_id, report_type, cohort_type
FROM (SELECT *, unnest(range(1, 7)) AS position FROM validate_requests WHERE valid) JOIN report_kinds USING (position)
