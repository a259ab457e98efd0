-- Cars on which one component failed on several days, and the mean gap between those days.
-- uses: complaint_details
WITH incidents AS (
    SELECT DISTINCT make, model, model_year, component_norm AS component, vin, incident_date
    FROM complaint_details
    WHERE make IS NOT NULL AND model IS NOT NULL AND component IS NOT NULL AND vin IS NOT NULL
      AND year(incident_date) - model_year BETWEEN -1 AND 30
      AND (received_date IS NULL OR incident_date <= received_date)
), gaps AS (
    SELECT *, incident_date - lag(incident_date) OVER (
        PARTITION BY make, model, model_year, component, vin ORDER BY incident_date
    ) AS gap
    FROM incidents
)
SELECT make, model, model_year, component,
       count(DISTINCT vin) AS cars, count(DISTINCT vin) FILTER (gap IS NOT NULL) AS repeat_cars,
       repeat_cars / cars AS repeat_share, avg(gap) AS mean_days_between
FROM gaps
GROUP BY make, model, model_year, component
HAVING repeat_cars > 0
