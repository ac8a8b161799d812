-- uses: sales
SELECT
    brand_id, customer_email,
    (sum(count(*)) OVER (PARTITION BY brand_id))::BIGINT AS brand_lines,
    count(*) AS n_lines,
    n_lines / brand_lines AS line_share
FROM sales
WHERE customer_email IS NOT NULL
GROUP BY brand_id, customer_email
QUALIFY n_lines * 100 >= brand_lines
