-- uses: cells_by_load
WITH compared AS (
    SELECT
        *,
        lag((load + 1, cohort_size, total_sales, cumulative_total_spent, repeat_purchasers)) OVER (
            PARTITION BY brand_id, cohort_type, cohort, months_since_first_purchase ORDER BY load
        ) IS DISTINCT FROM (load, cohort_size, total_sales, cumulative_total_spent, repeat_purchasers) AS changed
    FROM cells_by_load
)
SELECT
    * EXCLUDE (load, changed),
    max(load) FILTER (changed) OVER (PARTITION BY brand_id, cohort_type, cohort, months_since_first_purchase)
        AS changed_in_batch
FROM compared
QUALIFY load = 3
