-- uses: brand_ends, report_kinds
SELECT
    brand_id, report_type, cohort_type, start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date,
    report_type || '_' || cohort_type || '_20250401_060000.csv' AS file_name
FROM (SELECT *, unnest(range(1, 7)) AS position FROM brand_ends) JOIN report_kinds USING (position)
