-- The key of each landed complaint.
-- uses: map_complaint_records
SELECT record_id, complaint_pk FROM map_complaint_records
