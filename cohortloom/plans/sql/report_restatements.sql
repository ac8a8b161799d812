-- uses: cells_by_load
WITH closed AS (
    FROM (FROM cells_by_load WHERE cohort_type = 'Month')
    WHERE try_cast(cohort || '-01' AS DATE) + to_months(months_since_first_purchase) < '2024-07-01'
)
SELECT
    brand_id, cohort, months_since_first_purchase,
    CASE WHEN earlier.load IS NULL THEN 'added' WHEN later.load IS NULL THEN 'removed' ELSE 'changed' END AS change,
    earlier.cohort_size AS old_cohort_size, later.cohort_size AS new_cohort_size,
    earlier.total_sales AS old_total_sales, later.total_sales AS new_total_sales,
    earlier.repeat_purchasers AS old_repeat_purchasers, later.repeat_purchasers AS new_repeat_purchasers
FROM (FROM closed WHERE load = 1) earlier
FULL JOIN (FROM closed WHERE load = 3) later USING (brand_id, cohort, months_since_first_purchase)
WHERE (old_cohort_size, old_total_sales, old_repeat_purchasers)
    IS DISTINCT FROM (new_cohort_size, new_total_sales, new_repeat_purchasers)
