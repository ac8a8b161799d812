-- uses: requested_names as brands, validate_requests, report_bundles_all_brands
SELECT
    request_id, brand_name, requests.brand_id,
    if(status = 'success', 200, 400) AS http_status,
    coalesce(error, status) AS outcome,
    start_date, end_date, customers,
    if(
        status = 'success',
        strftime(max(received_at) OVER (PARTITION BY brand_name, requests.brand_id), '%Y%m%d_%H%M%S'),
        NULL
    ) AS run_stamp
FROM validate_requests requests
LEFT JOIN report_bundles_all_brands bundles
    ON valid AND bundles.brand_id = brand_name AND report_type = 'LTV' AND cohort_type = 'Month'
