-- What each uploaded file does to the raw tables.
-- uses: file_outcomes, mapped_uploads
WITH judged AS (
    SELECT file_id, row_key,
           file_id = min(file_id) OVER same_key AND if(
               kind = 'recalls',
               row_key NOT IN (SELECT recall_pk FROM raw_recalls),
               row_key NOT IN (SELECT complaint_pk FROM raw_complaints)
           ) AS inserts,
           file_id = max(file_id) OVER same_key AS stays
    FROM mapped_uploads
    WINDOW same_key AS (PARTITION BY kind, row_key)
)
SELECT file_id, outcome,
       count(row_key) AS records_loaded,
       count(DISTINCT row_key) FILTER (inserts) AS keys_inserted,
       count(DISTINCT row_key) FILTER (NOT inserts) AS keys_updated,
       count(DISTINCT row_key) FILTER (stays) AS rows_current
FROM file_outcomes LEFT JOIN judged USING (file_id)
GROUP BY ALL
