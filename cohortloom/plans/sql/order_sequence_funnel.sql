-- uses: customer_orders
WITH numbered AS (
    SELECT
        *,
        least(row_number() OVER in_order, 10)::INTEGER AS order_number,
        (lead(day) OVER in_order)::DATE - day::DATE AS days
    FROM customer_orders
    WINDOW in_order AS (PARTITION BY brand_id, customer_email ORDER BY day, order_id)
)
SELECT
    brand_id, order_number, count(*) AS orders, count(DISTINCT customer_email) AS customers,
    count(days) / count(*) AS continuation_rate, sum(value) / count(*) AS avg_order_value,
    median(days::DOUBLE) AS median_days_to_next
FROM numbered
GROUP BY ALL
