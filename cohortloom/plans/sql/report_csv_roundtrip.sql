-- uses: repeat_rate_by_product
WITH fields AS (
    SELECT DISTINCT brand_id, cohort, -1 AS place, 'cohort_size' AS column_name, cohort_size::DOUBLE AS value
    FROM repeat_rate_by_product
    UNION ALL
    SELECT brand_id, cohort, months_since_first_purchase, months_since_first_purchase::VARCHAR, repeat_purchase_rate
    FROM repeat_rate_by_product
    WHERE months_since_first_purchase IS NOT NULL
)
SELECT
    brand_id,
    dense_rank() OVER (PARTITION BY brand_id ORDER BY cohort) AS row_no,
    (1 + dense_rank() OVER (PARTITION BY brand_id ORDER BY place))::INTEGER AS column_no,
    cohort, column_name, value
FROM fields
