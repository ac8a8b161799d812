-- uses: typed_lines
WITH classed AS (
    SELECT
        brand_id, total_sales,
        CASE
            WHEN total_sales = 0 AND product_title IS NULL THEN 'empty'
            WHEN day IS NULL THEN 'undated'
            WHEN customer_email IS NULL THEN 'anonymous'
            ELSE 'reported'
        END AS fate
    FROM typed_lines
)
SELECT
    brand_id,
    count(*) AS raw_lines,
    count(*) FILTER (fate = 'empty') AS empty_lines,
    count(*) FILTER (fate = 'undated') AS undated_lines,
    count(*) FILTER (fate = 'anonymous') AS anonymous_lines,
    count(*) FILTER (fate = 'reported') AS reported_lines,
    coalesce(sum(total_sales), 0)::DOUBLE AS raw_sales,
    coalesce(sum(total_sales) FILTER (fate = 'undated'), 0)::DOUBLE AS undated_sales,
    coalesce(sum(total_sales) FILTER (fate = 'anonymous'), 0)::DOUBLE AS anonymous_sales,
    coalesce(sum(total_sales) FILTER (fate = 'reported'), 0)::DOUBLE AS month_report_sales,
    month_report_sales AS product_report_sales
FROM classed
GROUP BY brand_id
