-- Every day from the first event to the last.
-- uses: staged_events
SELECT unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY))::DATE AS date_id
FROM staged_events
