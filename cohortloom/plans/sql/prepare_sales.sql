-- uses: clean_lines, first_purchase, fill_first_product
SELECT
    clean_lines.*, own.first_order_id, own.first_purchase_day, filled.first_product,
    coalesce(order_id = own.first_order_id, false) AS is_first_purchase,
    NOT is_first_purchase AS is_repeat_purchase,
    date_trunc('month', day)::DATE AS purchase_month
FROM clean_lines
LEFT JOIN first_purchase own USING (brand_id, customer_email)
LEFT JOIN fill_first_product filled USING (brand_id, customer_email)
