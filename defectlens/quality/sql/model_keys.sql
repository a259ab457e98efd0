-- The key value of every row of the staging models and the star schema.
-- uses: dim_vehicle, dim_component, dim_date, fact_recalls, fact_complaints
SELECT 'stg_recalls' AS model_name, 'recall_pk' AS column_name, recall_pk AS key_value
FROM stg_recalls
UNION ALL SELECT 'stg_complaints', 'complaint_pk', complaint_pk FROM stg_complaints
UNION ALL SELECT 'dim_vehicle', 'vehicle_id', vehicle_id FROM dim_vehicle
UNION ALL SELECT 'dim_component', 'component_id', component_id FROM dim_component
UNION ALL SELECT 'dim_date', 'date_id', date_id::VARCHAR FROM dim_date
UNION ALL SELECT 'fact_recalls', 'recall_pk', recall_pk FROM fact_recalls
UNION ALL SELECT 'fact_complaints', 'complaint_pk', complaint_pk FROM fact_complaints
