-- Per kind and key, the last record of the last file.
-- uses: mapped_uploads
SELECT DISTINCT ON (kind, row_key)
       kind, row_key, file_id, record_no, make, component,
       coalesce(report_date, received_date) AS event_date, ingested_at
FROM mapped_uploads
ORDER BY kind, row_key, file_id DESC, record_no DESC
