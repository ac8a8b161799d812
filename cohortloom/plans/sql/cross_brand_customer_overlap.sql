-- uses: first_purchase
WITH sized AS (
    SELECT brand_id, customer_email, first_purchase_day::DATE AS date, count(*) OVER (PARTITION BY brand_id) AS size
    FROM first_purchase
)
SELECT
    a.brand_id AS brand_a, b.brand_id AS brand_b,
    count(*) AS shared_customers,
    count(*) FILTER (a.date < b.date) AS a_first,
    count(*) FILTER (a.date > b.date) AS b_first,
    count(*) FILTER (a.date = b.date) AS same_date,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.customer_email = b.customer_email AND a.brand_id < b.brand_id
GROUP BY a.brand_id, b.brand_id, a.size, b.size
