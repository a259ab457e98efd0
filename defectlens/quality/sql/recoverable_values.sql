-- Empty values of current records, with the first payload field that gives a readable one.
-- uses: stg_recalls, stg_complaints
WITH gaps (feed, row_key, column_name, names, raw_payload) AS (
    SELECT 'recalls', recall_pk, 'report_date',
           ['report_received_date', 'report_date', 'report_receive_date', 'recall_date', 'date'],
           raw_payload
    FROM stg_recalls WHERE report_date IS NULL
    UNION ALL
    SELECT 'complaints', complaint_pk, gap.name, gap.names, raw_payload
    FROM stg_complaints, LATERAL (VALUES
        ('model_year', model_year IS NULL, ['ModelYear', 'model_year', 'Year', 'modelYear']),
        ('component', component_raw IS NULL, ['Component', 'component', 'components']),
        ('incident_date', incident_date IS NULL, ['IncidentDate', 'incident_date', 'incidentOn']),
        ('received_date', received_date IS NULL, ['DateReceived', 'date_received', 'filedOn'])
    ) AS gap (name, is_empty, names)
    WHERE gap.is_empty
), sent AS (
    SELECT *, json_extract(try_cast(raw_payload AS JSON), '$.' || source_field) AS token,
           regexp_replace(token ->> '$', '^[[:space:]\pZ\x85]+|[[:space:]\pZ\x85]+$', '', 'g') AS bare,
           regexp_replace(bare, '(?s)[T ].*', '') AS day_text
    FROM (SELECT *, unnest(names) AS source_field FROM gaps)
), readings AS (
    SELECT *,
           CASE WHEN column_name = 'component' THEN trim(token ->> '$', ' ')
                WHEN column_name = 'model_year' THEN regexp_extract(bare, '^((19|20)\d\d)(\.0+)?$', 1)
                WHEN day_text ~ '0000.*|.*/0000' THEN NULL
                WHEN day_text ~ '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{8}'
                THEN try_strptime(day_text, ['%Y-%m-%d', '%m/%d/%Y', '%Y%m%d'])::DATE::VARCHAR
           END AS recovered_value
    FROM sent
    WHERE token::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{}')
)
SELECT feed, row_key, column_name, source_field, recovered_value
FROM readings
WHERE recovered_value <> ''
QUALIFY row_number() OVER (
    PARTITION BY feed, row_key, column_name ORDER BY list_position(names, source_field)
) = 1
