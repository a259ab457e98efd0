-- The last ingested version of each complaint.
SELECT DISTINCT ON (complaint_pk) *
FROM raw_complaints
ORDER BY complaint_pk, ingested_at DESC
