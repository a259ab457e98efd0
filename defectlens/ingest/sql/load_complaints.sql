-- Per key the last landed complaint, or else the stored one.
-- uses: map_complaint_records, latest_complaints
SELECT DISTINCT ON (complaint_pk) * EXCLUDE (record_id)
FROM (FROM map_complaint_records UNION ALL BY NAME FROM latest_complaints)
ORDER BY complaint_pk, record_id DESC NULLS LAST
