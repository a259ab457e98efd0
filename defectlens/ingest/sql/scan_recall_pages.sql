-- The records of the complete scans.
-- uses: visited_records
SELECT run_id, page_offset, record_no, list_unique(json_keys(payload))::INT AS field_count, payload
FROM visited_records
WHERE outcome = 'complete'
