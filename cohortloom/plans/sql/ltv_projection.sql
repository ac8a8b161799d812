-- uses: month_cohort_ages, month_cohort_revenue
WITH steps AS (
    SELECT
        brand_id, cohort, months_since_first_purchase, cohort_size,
        months_since_first_purchase > age AS projected,
        CASE
            WHEN projected THEN sum(amount) OVER peers / sum(cohort_size) FILTER (NOT projected) OVER peers
            ELSE amount / cohort_size
        END AS step
    FROM (SELECT *, unnest(range(24))::INTEGER AS months_since_first_purchase FROM month_cohort_ages)
    LEFT JOIN month_cohort_revenue USING (brand_id, cohort, months_since_first_purchase)
    WINDOW peers AS (PARTITION BY brand_id, months_since_first_purchase)
)
SELECT
    * EXCLUDE (step),
    sum(coalesce(step, 0)) OVER (PARTITION BY brand_id, cohort ORDER BY months_since_first_purchase) AS ltv
FROM steps
