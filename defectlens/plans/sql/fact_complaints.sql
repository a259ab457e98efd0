-- The dated complaints.
-- uses: staged_events
SELECT complaint_pk, vehicle_id, component_id, date_id, odi_number, state,
       source, source_id, component_raw, component_norm, ingested_at
FROM staged_events
WHERE NOT is_recall AND date_id IS NOT NULL
