-- uses: file_records, file_shapes, missing_tokens
WITH placed AS (
    SELECT url, row_seq, header, fields, generate_subscripts(header, 1) AS place
    FROM file_records JOIN file_shapes USING (url)
    WHERE status = 'ok' AND row_seq >= 0
),
named AS (
    SELECT
        url, row_seq, header[place] AS name,
        if(fields[place] NOT IN (FROM missing_tokens), fields[place], NULL) AS value
    FROM placed
    WHERE list_position(header, header[place]) = place
)
SELECT
    url, row_seq,
    max(value) FILTER (name = 'order_id') AS order_id,
    max(value) FILTER (name = 'day') AS day,
    max(value) FILTER (name = 'customer_email') AS customer_email,
    max(value) FILTER (name = 'product_title') AS product_title,
    max(value) FILTER (name = 'total_sales') AS total_sales,
    coalesce(list_sort(list(name || '=' || value) FILTER (
        value IS NOT NULL AND name NOT IN ('order_id', 'day', 'customer_email', 'product_title', 'total_sales')
    )), []) AS extra_fields
FROM named
GROUP BY url, row_seq
