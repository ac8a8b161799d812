-- uses: customer_lines
SELECT
    brand_id, customer_email, month_cohort, product_cohort, first_purchase_day,
    max(day)::DATE AS last_date,
    (min(day) FILTER (is_repeat_purchase))::DATE AS repeat_date,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(total_sales), 0) AS spend
FROM customer_lines
GROUP BY ALL
