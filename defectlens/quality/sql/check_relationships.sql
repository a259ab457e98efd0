-- Fact rows whose vehicle, component or date is missing from its dimension.
-- uses: staged_events, dim_vehicle, dim_component, dim_date
WITH facts AS (
    SELECT *, if(is_recall, 'fact_recalls', 'fact_complaints') AS model_name,
           coalesce(recall_pk, complaint_pk) AS row_key
    FROM staged_events
    WHERE date_id IS NOT NULL
)
SELECT model_name, 'vehicle_id' AS column_name, row_key, vehicle_id AS missing_value
FROM facts ANTI JOIN dim_vehicle USING (vehicle_id)
UNION ALL
SELECT model_name, 'component_id', row_key, component_id
FROM facts ANTI JOIN dim_component USING (component_id)
WHERE component_id IS NOT NULL
UNION ALL
SELECT model_name, 'date_id', row_key, date_id::VARCHAR
FROM facts ANTI JOIN dim_date USING (date_id)
