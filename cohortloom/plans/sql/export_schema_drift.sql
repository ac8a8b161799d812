-- uses: select_uploads, file_shapes
WITH layouts AS (
    SELECT brand_id, upload_seq, list_filter(header, lambda name, place: list_position(header, name) = place) AS layout
    FROM select_uploads JOIN file_shapes USING (url)
    WHERE status = 'ok'
),
steps AS (
    SELECT *, lag(upload_seq) OVER in_order AS previous_upload_seq, lag(layout) OVER in_order AS previous
    FROM layouts
    WINDOW in_order AS (PARTITION BY brand_id ORDER BY upload_seq)
)
SELECT
    brand_id, upload_seq, previous_upload_seq,
    list_sort(list_filter(layout, lambda name: name NOT IN previous)) AS added,
    list_sort(list_filter(previous, lambda name: name NOT IN layout)) AS removed,
    list_filter(layout, lambda name: name IN previous) <> list_filter(previous, lambda name: name IN layout)
        AS reordered,
    list_has_any(removed, ['order_id', 'day', 'customer_email', 'product_title', 'total_sales']) AS lost_required
FROM steps
WHERE layout <> previous
