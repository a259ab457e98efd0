-- Daily counts with sums over the last 7 and 30 calendar days.
-- uses: staged_events
WITH counted AS (
    SELECT date_id, vehicle_id, component_id,
           count(*) FILTER (is_recall) AS recall_count,
           count(*) FILTER (NOT is_recall) AS complaint_count
    FROM staged_events
    WHERE date_id IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
       (sum(past.complaint_count) FILTER (today.date_id - past.date_id < 7))::BIGINT AS complaints_7d,
       sum(past.complaint_count)::BIGINT AS complaints_30d,
       complaints_7d - coalesce(
           sum(past.complaint_count) FILTER (today.date_id - past.date_id BETWEEN 7 AND 13), 0
       )::BIGINT AS complaints_7d_growth
FROM counted today
JOIN counted past
  ON past.vehicle_id = today.vehicle_id
 AND past.component_id IS NOT DISTINCT FROM today.component_id
 AND today.date_id - past.date_id BETWEEN 0 AND 29
GROUP BY today.date_id, today.vehicle_id, today.component_id, today.recall_count, today.complaint_count
