WITH requests AS (
    SELECT DISTINCT request_id, received_at, if(try(json_type(body)) = 'OBJECT', body, NULL) AS object
    FROM report_requests
),
members AS (
    SELECT
        request_id, key, id,
        CASE
            WHEN type = 'VARCHAR' THEN nullif(value ->> '$', '')
            WHEN type IN ('BIGINT', 'UBIGINT') THEN nullif(value ->> '$', '0')
        END AS text
    FROM requests, json_each(object)
),
fields AS (
    SELECT
        request_id,
        last(text ORDER BY id) FILTER (key = 'brand_name') AS brand_name,
        last(text ORDER BY id) FILTER (key = 'brand_id') AS brand_id
    FROM members
    GROUP BY request_id
)
SELECT
    request_id, received_at, brand_name, brand_id,
    brand_name IS NOT NULL AND brand_id IS NOT NULL AS valid,
    CASE
        WHEN object IS NULL THEN 'Invalid body'
        WHEN brand_name IS NULL THEN 'Brand name not specified'
        WHEN brand_id IS NULL THEN 'Brand ID not specified'
    END AS error
FROM requests LEFT JOIN fields USING (request_id)
