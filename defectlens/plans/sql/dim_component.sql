-- Every normalized component.
-- uses: staged_events
SELECT DISTINCT component_id, component_norm AS component_name
FROM staged_events
WHERE component_id IS NOT NULL
