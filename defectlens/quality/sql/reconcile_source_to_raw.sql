-- Keys that are in only one of a vehicle's last good listing and its staged complaints.
-- uses: unwrap_complaint_responses, stg_complaints
WITH listings AS (
    SELECT max(response_id) AS response_id, make, model, model_year FROM good_responses GROUP BY ALL
), records AS (
    SELECT response_id, NULL AS ingested_at, payload FROM unwrap_complaint_responses
), listed AS (
    SELECT listings.*, complaint_pk FROM listings JOIN (${mapped_complaints}) USING (response_id)
), stored AS (
    SELECT listings.*, complaint_pk FROM listings JOIN stg_complaints USING (make, model, model_year)
)
SELECT *, if(complaint_pk IN (SELECT complaint_pk FROM stg_complaints), 'other_vehicle', 'not_loaded')
              AS finding
FROM (FROM listed EXCEPT FROM stored)
UNION ALL
SELECT *, 'not_listed' FROM (FROM stored EXCEPT FROM listed)
