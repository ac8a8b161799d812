-- uses: sales
SELECT
    brand_id, customer_email,
    first(order_id ORDER BY day, product_title DESC NULLS LAST, upload_seq, row_seq)
        FILTER (order_id IS NOT NULL) AS first_order_id,
    min(day) AS first_purchase_day,
    first(product_title ORDER BY day, product_title DESC) FILTER (product_title IS NOT NULL) AS first_product
FROM sales
WHERE customer_email IS NOT NULL
GROUP BY brand_id, customer_email
