-- The size and date span of each published model.
-- uses: dim_vehicle, dim_component, dim_date, fact_recalls, fact_complaints, daily_quality_kpis
SELECT 'stg_recalls' AS model_name, 'view' AS stored_as, count(*) AS row_count,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM stg_recalls
UNION ALL
SELECT 'stg_complaints', 'view', count(*), min(received_date), max(received_date) FROM stg_complaints
UNION ALL SELECT 'dim_vehicle', 'table', count(*), NULL, NULL FROM dim_vehicle
UNION ALL SELECT 'dim_component', 'table', count(*), NULL, NULL FROM dim_component
UNION ALL SELECT 'dim_date', 'table', count(*), min(date_id), max(date_id) FROM dim_date
UNION ALL SELECT 'fact_recalls', 'table', count(*), min(date_id), max(date_id) FROM fact_recalls
UNION ALL SELECT 'fact_complaints', 'table', count(*), min(date_id), max(date_id) FROM fact_complaints
UNION ALL
SELECT 'daily_quality_kpis', 'table', count(*), min(date_id), max(date_id) FROM daily_quality_kpis
