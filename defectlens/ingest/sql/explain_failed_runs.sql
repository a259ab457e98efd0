-- The request that made each failed run fail, and its last answer.
-- uses: run_ingest, run_settings, scan_outcomes, vehicle_answers
WITH failed AS (
    SELECT run_id, failed_step, make, NULL::VARCHAR AS model, NULL::VARCHAR AS model_year,
           false AS is_unusable, stop AS page_offset, response_id, http_status, body
    FROM (SELECT *, coalesce(stop_offset, 0) AS stop
          FROM run_ingest LEFT JOIN scan_outcomes USING (run_id) WHERE failed_step = 'recalls')
    LEFT JOIN (SELECT DISTINCT ON (run_id, page_offset) *, page_offset AS stop FROM recall_pages
               ORDER BY run_id, page_offset, response_id DESC) USING (run_id, stop)
    UNION ALL
    SELECT run_id, failed_step, s.make, typed.model, typed.model_year,
           s.model_year IS NULL, NULL, a.response_id, http_status, body
    FROM run_ingest JOIN run_settings AS s USING (run_id) JOIN ingest_runs AS typed USING (run_id)
    LEFT JOIN vehicle_answers AS a
        ON a.make = s.make AND a.model = s.model AND a.model_year = s.model_year
    LEFT JOIN complaint_responses AS r ON r.response_id = a.response_id
    WHERE failed_step = 'complaints'
)
SELECT run_id, failed_step,
       CASE WHEN is_unusable THEN 'unusable_year'
            WHEN response_id IS NULL THEN 'no_response'
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status >= 400 THEN 'http_error'
            ELSE 'bad_body'
       END AS cause,
       make, model, model_year, page_offset, response_id, http_status, left(body, 500) AS body_start
FROM failed
