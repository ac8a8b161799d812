WITH dated AS (
    SELECT *, first(o_orderkey) OVER by_date AS first_key, first(o_orderdate) OVER by_date AS first_date
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_orderkey IN (SELECT l_orderkey FROM lineitem)
    WINDOW by_date AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)
)
SELECT
    'warehouse' AS brand_id, 'Month' AS cohort_type, strftime(first_date, '%Y-%m') AS cohort,
    date_diff('month', first_date, o_orderdate)::INTEGER AS months_since_first_purchase,
    o_custkey AS customer_email,
    try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 4)) AS total_sales,
    o_orderkey <> first_key AS is_repeat_purchase
FROM dated JOIN lineitem ON l_orderkey = o_orderkey
