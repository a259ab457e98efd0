-- Each run's outcome, retries and overlap between pages.
-- uses: scan_outcomes, visited_records
WITH records AS (SELECT run_id, NULL AS ingested_at, payload FROM visited_records),
content AS (
    SELECT run_id, count(*) AS seen, count(DISTINCT recall_pk) AS keys
    FROM (${mapped_recalls})
    GROUP BY run_id
), traffic AS (
    SELECT run_id, count(*) AS answers, count(DISTINCT page_offset) AS offsets
    FROM recall_pages
    GROUP BY run_id
)
SELECT run_id, coalesce(outcome, 'missing_page') AS outcome, coalesce(stop_offset, 0) AS stop_offset,
       coalesce(answers, 0) AS responses, coalesce(answers - offsets, 0) AS retries,
       coalesce(seen, 0) AS records, coalesce(seen - keys, 0) AS repeated_records
FROM ingest_runs
LEFT JOIN scan_outcomes USING (run_id)
LEFT JOIN traffic USING (run_id)
LEFT JOIN content USING (run_id)
