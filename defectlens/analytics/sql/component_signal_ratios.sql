-- A component's share of one vehicle's complaints over its share of all other vehicles'.
-- uses: stg_complaints
WITH counted AS (
    SELECT make, model, model_year, component_norm AS component, count(*) AS complaints
    FROM stg_complaints
    WHERE COLUMNS('^(make|model|model_year|component_norm)$') IS NOT NULL
    GROUP BY ALL
), totalled AS (
    SELECT *,
           (sum(complaints) OVER (PARTITION BY make, model, model_year))::BIGINT AS vehicle_complaints,
           (sum(complaints) OVER (PARTITION BY component))::BIGINT - complaints AS other_complaints,
           (sum(complaints) OVER ())::BIGINT - vehicle_complaints AS other_total
    FROM counted
)
SELECT *,
       complaints / vehicle_complaints / (nullif(other_complaints, 0) / other_total) AS reporting_ratio,
       other_complaints > 0 AND complaints * other_total >= 2 * other_complaints * vehicle_complaints
           AS is_signal
FROM totalled
WHERE complaints >= 3
