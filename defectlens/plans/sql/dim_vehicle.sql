-- Every vehicle with a make.
-- uses: staged_events
SELECT DISTINCT vehicle_id, make, model, model_year FROM staged_events WHERE make IS NOT NULL
