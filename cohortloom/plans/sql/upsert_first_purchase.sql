-- uses: lines_by_load as export_lines, first_purchase
SELECT
    latest.* REPLACE (latest.brand_id[2:] AS brand_id),
    CASE
        WHEN stored.brand_id IS NULL THEN 'inserted'
        WHEN (stored.first_order_id, stored.first_purchase_day, stored.first_product)
            IS DISTINCT FROM (latest.first_order_id, latest.first_purchase_day, latest.first_product) THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM first_purchase latest
LEFT JOIN first_purchase stored
    ON stored.brand_id = '1' || latest.brand_id[2:] AND stored.customer_email = latest.customer_email
WHERE latest.brand_id[1] = '3'
