-- uses: sales
SELECT
    brand_id, day::DATE AS sale_date,
    count(*) AS n_lines,
    coalesce(sum(total_sales), 0)::DOUBLE AS total_sales,
    count(*) FILTER (landed_at::DATE - day::DATE > 30) AS late_lines,
    coalesce(sum(total_sales) FILTER (landed_at::DATE - day::DATE > 30), 0)::DOUBLE AS late_sales,
    max(landed_at) AS last_landed_at
FROM sales
GROUP BY brand_id, sale_date
