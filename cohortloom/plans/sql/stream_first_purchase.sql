-- uses: first_purchase, sales
SELECT
    first_purchase.*,
    max(day) AS last_purchase_day, count(*) AS n_lines, coalesce(sum(total_sales), 0)::DOUBLE AS total_spent
FROM first_purchase JOIN sales USING (brand_id, customer_email)
GROUP BY ALL
