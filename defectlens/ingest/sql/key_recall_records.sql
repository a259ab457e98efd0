-- The key of each landed recall.
-- uses: map_recall_records
SELECT record_id, recall_pk FROM map_recall_records
