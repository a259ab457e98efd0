-- The recalls that the runs load when a blank date setting sets no bound.
-- uses: scan_recall_pages, probe_recall_fields, run_settings
WITH bounds AS (
    SELECT run_id,
           if(regexp_matches(start_date, '[^[:space:]\pZ\x85]'), start_date, NULL) AS earliest,
           if(regexp_matches(end_date, '[^[:space:]\pZ\x85]'), end_date || 'T00:00:00.000', NULL) AS latest
    FROM ingest_runs
), records AS (
    SELECT run_id, page_offset, record_no, requested_at AS ingested_at, payload,
           if(json_type(payload, make_field) = 'VARCHAR', payload ->> make_field, NULL) AS make_text,
           if(json_type(payload, date_field) = 'VARCHAR', payload ->> date_field, NULL) AS date_text
    FROM scan_recall_pages JOIN probe_recall_fields USING (run_id)
    JOIN run_settings USING (run_id) JOIN bounds USING (run_id)
    WHERE starts_with(upper(make_text), upper(make))
      AND (date_field IS NULL
           OR (earliest IS NULL OR date_text >= earliest) AND (latest IS NULL OR date_text <= latest))
)
SELECT DISTINCT ON (recall_pk) recall_pk, run_id, make, component, report_date, ingested_at,
       count(*) OVER (PARTITION BY recall_pk) AS deliveries,
       recall_pk NOT IN (SELECT recall_pk FROM raw_recalls) AS is_new
FROM (${mapped_recalls})
ORDER BY recall_pk, run_id DESC, page_offset DESC, record_no DESC
