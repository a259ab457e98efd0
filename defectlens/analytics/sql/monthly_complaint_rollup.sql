-- Monthly totals at four levels of detail.
-- uses: stg_complaints
SELECT month_start,
       CASE grouping(make, model, model_year)
           WHEN 0 THEN 'vehicle' WHEN 1 THEN 'model' WHEN 3 THEN 'make' ELSE 'all'
       END AS grain,
       make, model, model_year,
       count(*) AS complaints,
       count(DISTINCT component_norm) AS components,
       count(DISTINCT state) AS states
FROM (SELECT *, date_trunc('month', received_date)::DATE AS month_start FROM stg_complaints)
WHERE month_start IS NOT NULL
GROUP BY month_start, ROLLUP (make, model, model_year)
