-- uses: validate_requests
WITH spaced AS (
    SELECT
        *,
        received_at > lag(received_at) OVER (PARTITION BY brand_name, brand_id ORDER BY received_at)
            + INTERVAL 10 MINUTES AS opens
    FROM validate_requests
    WHERE valid
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY brand_name, brand_id ORDER BY received_at) AS burst FROM spaced
)
SELECT
    brand_name, brand_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS requests,
    last(request_id ORDER BY received_at, request_id) AS run_request_id
FROM numbered
GROUP BY brand_name, brand_id, burst
