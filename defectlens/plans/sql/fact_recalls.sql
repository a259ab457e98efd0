-- The dated recalls.
-- uses: staged_events
SELECT recall_pk, vehicle_id, component_id, date_id,
       source, source_id, component_raw, component_norm, ingested_at
FROM staged_events
WHERE is_recall AND date_id IS NOT NULL
