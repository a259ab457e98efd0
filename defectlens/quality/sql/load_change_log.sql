-- What each landed complaint changes; the stored row comes before all deliveries of its key.
-- uses: map_complaint_records, latest_complaints
WITH versions AS (
    SELECT record_id, complaint_pk,
           to_json(struct_pack(
               odi_number, make, model, model_year, component, incident_date, received_date, state
           )) AS after,
           lag(after) OVER (PARTITION BY complaint_pk ORDER BY record_id NULLS FIRST) AS before
    FROM (FROM map_complaint_records UNION ALL BY NAME FROM latest_complaints)
), compared AS (
    SELECT *, list_filter(
        json_keys(after),
        lambda name: before IS NOT NULL AND (before ->> name) IS DISTINCT FROM (after ->> name)
    ) AS changed
    FROM versions
    WHERE record_id IS NOT NULL
)
SELECT record_id, complaint_pk,
       CASE WHEN before IS NULL THEN 'insert' WHEN len(changed) > 0 THEN 'update' ELSE 'unchanged' END
           AS change_type,
       coalesce(array_to_string(changed, ','), '') AS changed_columns,
       len(list_filter(changed, lambda name: (after ->> name) IS NULL))::INT AS values_lost
FROM compared
