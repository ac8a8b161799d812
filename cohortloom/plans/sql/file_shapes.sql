-- uses: file_records
WITH headers AS (SELECT url, fields AS header FROM file_records WHERE row_seq = -1)
SELECT
    url, header,
    CASE
        WHEN bool_or(is_absent) THEN 'no_content'
        WHEN bool_or(is_open) THEN 'open_quote'
        WHEN header IS NULL THEN 'no_header'
        WHEN max(list_max(fields[len(header) + 1:])) <> '' THEN 'long_record'
        ELSE 'ok'
    END AS status,
    count(*) - 1 AS n_records,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    list_filter(
        ['customer_email', 'day', 'order_id', 'product_title', 'total_sales'], lambda name: name NOT IN header
    ) AS missing_columns
FROM (SELECT url, content IS NULL AS is_absent FROM export_files)
LEFT JOIN headers USING (url)
LEFT JOIN file_records USING (url)
GROUP BY url, header
