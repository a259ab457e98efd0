-- Vehicles that differ only in case or white space.
-- uses: staged_events
SELECT *, count(*) OVER alike AS variants,
       first(make) OVER alike AS preferred_make, first(model) OVER alike AS preferred_model
FROM (
    SELECT vehicle_id, make, model, model_year, count(*) AS staged_rows
    FROM staged_events
    WHERE make IS NOT NULL
    GROUP BY ALL
)
WINDOW alike AS (
    PARTITION BY regexp_replace(upper(make), '[[:space:]]', '', 'g'),
                 regexp_replace(upper(model), '[[:space:]]', '', 'g'), model_year
    ORDER BY staged_rows DESC, make, model
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY variants > 1
