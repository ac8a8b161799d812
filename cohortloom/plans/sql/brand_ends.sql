-- uses: sales
SELECT brand_id, min(day)::DATE AS start_date, max(day)::DATE AS end_date FROM sales GROUP BY ALL
