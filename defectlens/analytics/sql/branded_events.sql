-- The dated staged records that have a make, with its brand.
-- uses: staged_events
SELECT staged_events.*, coalesce(brand, upper(make)) AS brand, component_norm AS component
FROM staged_events LEFT JOIN maker_names ON maker_name = upper(make)
WHERE make IS NOT NULL AND date_id IS NOT NULL
