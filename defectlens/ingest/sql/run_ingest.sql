-- Each run's counts and the step at which it failed.
-- uses: run_settings, scan_outcomes, extract_recalls, extract_complaints
WITH judged AS (
    SELECT *,
           CASE WHEN outcome IS DISTINCT FROM 'complete' THEN 'recalls'
                WHEN complaints_skipped OR response_id IN (SELECT response_id FROM good_responses)
                    THEN NULL
                ELSE 'complaints'
           END AS failed_step
    FROM run_settings
    LEFT JOIN scan_outcomes USING (run_id)
    LEFT JOIN vehicle_answers USING (make, model, model_year)
), counted AS (
    SELECT *,
           (SELECT count(*) FROM extract_recalls found WHERE found.run_id = judged.run_id) AS recalls,
           (SELECT count(*) FROM extract_complaints found
            WHERE found.response_id = judged.response_id AND failed_step IS NULL) AS complaints
    FROM judged
)
SELECT run_id, make, start_date, end_date,
       recalls AS recalls_extracted, recalls AS recalls_loaded,
       complaints AS complaints_extracted, complaints AS complaints_loaded,
       complaints_skipped, failed_step
FROM counted
