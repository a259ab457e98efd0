-- The number of violations of each assertion.
-- uses: model_keys, check_unique, check_relationships, check_volume_spike
WITH keys(model_name, column_name) AS (
    VALUES ('stg_recalls', 'recall_pk'), ('stg_complaints', 'complaint_pk'),
           ('dim_vehicle', 'vehicle_id'), ('dim_component', 'component_id'), ('dim_date', 'date_id'),
           ('fact_recalls', 'recall_pk'), ('fact_complaints', 'complaint_pk')
), facts(model_name) AS (
    VALUES ('fact_recalls'), ('fact_complaints')
), assertions(model_name, column_name, check_name) AS (
    SELECT *, unnest(['not_null', 'unique']) FROM keys
    UNION ALL SELECT *, 'vehicle_id', 'not_null' FROM facts
    UNION ALL SELECT *, unnest(['vehicle_id', 'component_id', 'date_id']), 'relationships' FROM facts
    UNION ALL SELECT 'stg_complaints', 'received_date', 'volume_spike'
), violations(model_name, column_name, check_name) AS (
    SELECT model_name, column_name, 'not_null' FROM model_keys WHERE key_value IS NULL
    UNION ALL
    SELECT 'fact_recalls', 'vehicle_id', 'not_null' FROM fact_recalls WHERE vehicle_id IS NULL
    UNION ALL
    SELECT 'fact_complaints', 'vehicle_id', 'not_null' FROM fact_complaints WHERE vehicle_id IS NULL
    UNION ALL SELECT model_name, column_name, 'unique' FROM check_unique
    UNION ALL SELECT model_name, column_name, 'relationships' FROM check_relationships
    UNION ALL SELECT 'stg_complaints', 'received_date', 'volume_spike' FROM check_volume_spike
)
SELECT model_name, column_name, check_name,
       count(violations.check_name) AS failures, failures = 0 AS passed
FROM assertions LEFT JOIN violations USING (model_name, column_name, check_name)
GROUP BY model_name, column_name, check_name
