-- Where and why each run's scan stops, found by walking its pages one at a time.
-- uses: last_pages
WITH RECURSIVE visited(run_id, page_offset) AS (
    SELECT DISTINCT run_id, 0 FROM last_pages
    UNION ALL
    SELECT run_id, page_offset + 1000
    FROM visited JOIN last_pages USING (run_id, page_offset)
    WHERE outcome IS NULL
)
SELECT run_id, coalesce(outcome, 'missing_page') AS outcome, page_offset AS stop_offset
FROM (SELECT run_id, max(page_offset) AS page_offset FROM visited GROUP BY run_id)
LEFT JOIN last_pages USING (run_id, page_offset)
