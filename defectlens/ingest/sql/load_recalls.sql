-- Per key the last landed recall, or else the stored one.
-- uses: map_recall_records, latest_recalls
SELECT DISTINCT ON (recall_pk) * EXCLUDE (record_id)
FROM (FROM map_recall_records UNION ALL BY NAME FROM latest_recalls)
ORDER BY recall_pk, record_id DESC NULLS LAST
