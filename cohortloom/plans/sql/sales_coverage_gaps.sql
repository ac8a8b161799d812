-- uses: sales
WITH covered AS (
    SELECT DISTINCT brand_id, unnest(generate_series(min(day)::DATE, max(day)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM sales
    GROUP BY brand_id, upload_seq
)
SELECT
    brand_id,
    lag(date) OVER (PARTITION BY brand_id ORDER BY date) + 1 AS gap_start,
    date - 1 AS gap_end,
    (date - gap_start)::INTEGER AS gap_days
FROM covered
QUALIFY gap_days > 0
