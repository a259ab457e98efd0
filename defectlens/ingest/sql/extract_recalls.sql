-- Each run's scanned records that fit its make prefix and date window.
-- uses: scan_recall_pages, probe_recall_fields, run_settings
SELECT run_id, page_offset, record_no,
       if(json_type(payload, make_field) = 'VARCHAR', payload ->> make_field, NULL) AS make_text,
       if(json_type(payload, date_field) = 'VARCHAR', payload ->> date_field, NULL) AS date_text,
       payload
FROM scan_recall_pages JOIN probe_recall_fields USING (run_id) JOIN run_settings USING (run_id)
WHERE starts_with(upper(make_text), upper(make))
  AND (date_field IS NULL OR date_text BETWEEN start_date AND end_date || 'T00:00:00.000')
