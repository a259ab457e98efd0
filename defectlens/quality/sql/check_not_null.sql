-- One row per null in a staged column that the star schema depends on.
-- uses: staged_events
SELECT model_name, column_name, row_key
FROM (
    SELECT if(is_recall, 'stg_recalls', 'stg_complaints') AS model_name,
           coalesce(recall_pk, complaint_pk) AS row_key,
           unnest([if(is_recall, 'recall_pk', 'complaint_pk'), 'make', 'component_norm',
                   if(is_recall, 'report_date', 'received_date')]) AS column_name,
           unnest([row_key, make, component_norm, date_id::VARCHAR]) AS value
    FROM staged_events
)
WHERE value IS NULL
