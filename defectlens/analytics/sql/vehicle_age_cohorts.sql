-- Complaints per vehicle and age, next to the model year before.
-- uses: stg_complaints
WITH cohorts AS (
    SELECT make, model, model_year, (year(received_date) - model_year)::INT AS age_years,
           count(*) AS complaints
    FROM stg_complaints
    WHERE make IS NOT NULL AND model IS NOT NULL AND year(received_date) - model_year BETWEEN -1 AND 30
    GROUP BY ALL
)
SELECT cohorts.*,
       (sum(complaints) OVER (PARTITION BY make, model, model_year ORDER BY age_years))::BIGINT
           AS cumulative_complaints,
       prior_year_complaints
FROM cohorts
LEFT JOIN (
    SELECT make, model, model_year + 1 AS model_year, age_years, complaints AS prior_year_complaints
    FROM cohorts
) USING (make, model, model_year, age_years)
