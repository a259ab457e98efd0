-- The last ingested version of each recall.
SELECT DISTINCT ON (recall_pk) *
FROM raw_recalls
ORDER BY recall_pk, ingested_at DESC
