-- uses: cohort_lines
SELECT brand_id, cohort_type, cohort, count(DISTINCT customer_email) AS cohort_size FROM cohort_lines GROUP BY ALL
