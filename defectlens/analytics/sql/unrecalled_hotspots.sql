-- Vehicles and components with three or more complaints in 2024 and no recall since the first.
-- uses: recall_cases, complaint_cases
FROM (
    SELECT brand, model, model_year, component,
           count(*) AS complaints, min(received_date) AS first_date, max(received_date) AS last_date
    FROM complaint_cases
    WHERE year(received_date) = 2024 AND model IS NOT NULL AND model_year IS NOT NULL
    GROUP BY ALL
    HAVING complaints >= 3
) spot
ANTI JOIN recall_cases later
  ON later.brand = spot.brand AND later.component = spot.component AND report_date >= first_date
