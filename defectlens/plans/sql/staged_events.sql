-- Both staging models as one table, with their dimension keys.
-- uses: stg_recalls, stg_complaints
SELECT *,
       md5(concat(make, '|', model, '|', model_year)) AS vehicle_id,
       md5(component_norm) AS component_id,
       coalesce(report_date, received_date) AS date_id
FROM (
    SELECT true AS is_recall, * FROM stg_recalls
    UNION ALL BY NAME
    SELECT false AS is_recall, * FROM stg_complaints
)
