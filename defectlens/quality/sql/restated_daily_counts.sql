-- Daily counts up to 2023 that differ from what was known at its end.
-- uses: fact_complaints
WITH known_then AS (FROM raw_complaints WHERE ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
fact_then AS (WITH raw_complaints AS (FROM known_then) FROM (${fact_complaints}))
SELECT date_id, vehicle_id, component_id,
       count(*) FILTER (NOT is_now) AS count_then, count(*) FILTER (is_now) AS count_now,
       count_now - count_then AS difference
FROM (SELECT *, false AS is_now FROM fact_then UNION ALL SELECT *, true FROM fact_complaints)
WHERE date_id < DATE '2024-01-01'
GROUP BY date_id, vehicle_id, component_id
HAVING difference <> 0
