-- uses: missing_tokens
SELECT
    upload_seq, row_seq, brand_id, landed_at,
    if(order_id NOT IN (FROM missing_tokens), order_id, NULL) AS order_id,
    CASE
        WHEN regexp_full_match(
            trim(day, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?'
        ) AND left(trim(day, ' '), 4) BETWEEN '1678' AND '2261'
        THEN try_cast(regexp_extract(day, '\d{4}-\d\d-\d\d([ T][\d:.]+)?') AS TIMESTAMP)
    END AS day,
    if(customer_email NOT IN (FROM missing_tokens), customer_email, NULL) AS customer_email,
    if(product_title NOT IN (FROM missing_tokens), product_title, NULL) AS product_title,
    CASE
        WHEN regexp_full_match(trim(total_sales, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(total_sales AS DECIMAL(18, 4))
    END AS total_sales,
    if(channel NOT IN (FROM missing_tokens), channel, NULL) AS channel
FROM export_lines
