-- The last response for each vehicle, failed or not.
SELECT make, model, model_year, max(response_id) AS response_id FROM complaint_responses GROUP BY ALL
