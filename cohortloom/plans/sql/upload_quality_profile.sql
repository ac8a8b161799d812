-- uses: typed_lines, sales
SELECT
    brand_id, upload_seq,
    count(*) AS n_lines,
    n_lines - count(typed.order_id) AS missing_order_ids,
    n_lines - count(typed.customer_email) AS missing_emails,
    n_lines - count(typed.product_title) AS missing_titles,
    n_lines - count(typed.day) AS bad_days,
    n_lines - count(typed.total_sales) AS bad_amounts,
    count(sales.day) AS n_clean,
    count(DISTINCT sales.customer_email) AS customers,
    min(sales.day)::DATE AS first_date,
    max(sales.day)::DATE AS last_date,
    coalesce(sum(sales.total_sales), 0)::DOUBLE AS total_sales
FROM typed_lines typed LEFT JOIN sales USING (brand_id, upload_seq, row_seq)
GROUP BY brand_id, upload_seq
