-- Daily counts with sums over the series' last 7 and 30 rows. Without a component, the two kinds
-- of event never share a row.
-- uses: staged_events, dim_vehicle
WITH counted AS (
    SELECT date_id, vehicle_id, component_id, component_norm AS component,
           count(*) FILTER (is_recall) AS recall_count,
           count(*) FILTER (NOT is_recall) AS complaint_count
    FROM staged_events
    WHERE date_id IS NOT NULL
    GROUP BY date_id, vehicle_id, component_id, component_norm, is_recall AND component_id IS NULL
), summed AS (
    SELECT *,
           (sum(complaint_count) OVER (series ROWS 6 PRECEDING))::BIGINT AS complaints_7d,
           (sum(complaint_count) OVER (series ROWS 29 PRECEDING))::BIGINT AS complaints_30d,
           (sum(complaint_count) OVER (series ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING))::BIGINT
               AS earlier_7d
    FROM counted
    WINDOW series AS (PARTITION BY vehicle_id, component_id ORDER BY date_id, recall_count)
)
SELECT date_id, vehicle_id, make, model, model_year, component_id, component,
       recall_count, complaint_count, complaints_7d, complaints_30d,
       complaints_7d - earlier_7d AS complaints_7d_growth
FROM summed LEFT JOIN dim_vehicle USING (vehicle_id)
