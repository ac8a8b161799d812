-- uses: uploaded_lines as export_lines, load_statuses, matrix_cells, report_manifest
WITH published AS (
    SELECT
        brand_id, report_type, cohort_type,
        count(DISTINCT cohort) AS n_cohorts,
        count(DISTINCT months_since_first_purchase) AS n_offsets,
        (coalesce(sum(cohort_size), 0) // greatest(n_offsets, 1))::BIGINT AS customers,
        coalesce(sum(value), 0) AS value_sum,
        file_name, start_date, end_date
    FROM report_manifest LEFT JOIN matrix_cells USING (brand_id, report_type, cohort_type)
    GROUP BY brand_id, report_type, cohort_type, file_name, start_date, end_date
)
SELECT
    brand_id, report_type, cohort_type,
    if(load_status = 'success' AND file_name IS NULL, 'no_lines', load_status) AS status,
    n_cohorts, n_offsets, customers, value_sum, file_name, start_date, end_date
FROM (SELECT *, unnest(range(1, 7)) AS position FROM load_statuses)
JOIN report_kinds USING (position)
LEFT JOIN published USING (brand_id, report_type, cohort_type)
