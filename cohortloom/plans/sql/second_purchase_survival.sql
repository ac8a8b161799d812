-- uses: customer_totals, brand_ends
WITH durations AS (
    SELECT
        brand_id,
        (coalesce(repeat_date, end_date) - first_purchase_day::DATE)::INTEGER AS days,
        (sum(count(*)) OVER (PARTITION BY brand_id ORDER BY days DESC))::BIGINT AS at_risk,
        count(repeat_date) AS repeated,
        count(*) - repeated AS censored
    FROM customer_totals JOIN brand_ends USING (brand_id)
    GROUP BY brand_id, days
)
SELECT *, product(1 - repeated / at_risk) OVER (PARTITION BY brand_id ORDER BY days) AS survival FROM durations
