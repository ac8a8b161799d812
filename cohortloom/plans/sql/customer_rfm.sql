-- uses: customer_totals, brand_ends
SELECT
    brand_id, customer_email, month_cohort,
    (end_date - last_date)::INTEGER AS recency_days, orders, spend::DOUBLE AS total_spent,
    (1 + 5 * (rank() OVER (brand ORDER BY last_date) - 1) // count(*) OVER brand)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (brand ORDER BY orders) - 1) // count(*) OVER brand)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (brand ORDER BY spend) - 1) // count(*) OVER brand)::INTEGER AS m_score
FROM customer_totals JOIN brand_ends USING (brand_id)
WINDOW brand AS (PARTITION BY brand_id)
