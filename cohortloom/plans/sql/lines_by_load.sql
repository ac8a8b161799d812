-- The lines known after each of three loads. The load number goes before the brand id, which keeps the loads apart.
SELECT * REPLACE (load || brand_id AS brand_id)
FROM (SELECT *, unnest([1, 2, 3]) AS load FROM export_lines)
WHERE landed_at < CASE load WHEN 1 THEN '2024-07-01' WHEN 2 THEN '2025-01-01' ELSE 'infinity' END::TIMESTAMP
