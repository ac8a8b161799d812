-- uses: first_purchase, brand_ends
SELECT
    brand_id, strftime(first_purchase_day, '%Y-%m') AS cohort,
    date_diff('month', first_purchase_day, end_date) AS age, count(*) AS cohort_size
FROM first_purchase JOIN brand_ends USING (brand_id)
GROUP BY ALL
