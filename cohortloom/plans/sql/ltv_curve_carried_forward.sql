-- uses: month_cohort_ages, month_cohort_revenue
SELECT
    brand_id, cohort, months_since_first_purchase, cohort_size,
    coalesce(amount, 0)::DOUBLE AS revenue,
    sum(coalesce(amount, 0)) OVER (PARTITION BY brand_id, cohort ORDER BY months_since_first_purchase)
        / cohort_size AS ltv
FROM (SELECT *, unnest(range(age + 1))::INTEGER AS months_since_first_purchase FROM month_cohort_ages)
LEFT JOIN month_cohort_revenue USING (brand_id, cohort, months_since_first_purchase)
