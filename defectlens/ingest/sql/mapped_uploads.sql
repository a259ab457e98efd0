-- The records of the accepted files, each mapped by its file's kind.
-- uses: route_json_files
WITH uploaded AS (
    SELECT kind, file_id, record_no, arrived_at AS ingested_at, payload
    FROM route_json_files JOIN upload_files USING (file_id)
)
(WITH records AS (FROM uploaded WHERE kind = 'recalls')
 SELECT *, recall_pk AS row_key FROM (${mapped_recalls}))
UNION ALL BY NAME
(WITH records AS (FROM uploaded WHERE kind = 'complaints')
 SELECT *, complaint_pk AS row_key FROM (${mapped_complaints}))
