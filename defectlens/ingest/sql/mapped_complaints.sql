-- The JSON objects in a table `records` (with payload and ingested_at), in raw complaint columns.
WITH chosen AS (
    SELECT *,
           list_transform(
               [['ODINumber', 'odi_number', 'odiNumber', 'complaint_number'],
                ['Make', 'make'], ['Model', 'model'], ['ModelYear', 'model_year', 'Year'],
                ['Component', 'component'], ['DateReceived', 'date_received'],
                ['Summary', 'summary', 'Description'], ['IncidentDate', 'incident_date'],
                ['State', 'state'], ['ODINumber', 'odi_number']],
               lambda names: list_filter(
                   list_transform(names, lambda name: json_extract(doc, '$.' || name)),
                   lambda token: token::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{}')
               )[1] ->> '$'
           ) AS filled,
           list_transform(filled, lambda text: regexp_replace(
               coalesce(text, ''), '^[[:space:]\pZ\x85]+|[[:space:]\pZ\x85]+$', '', 'g'
           )) AS part,
           list_transform(part, lambda text: try_cast(
               regexp_extract(left(text, 10), '^(?:0000.*|(\d{4}-\d\d?-\d\d?))$', 1) AS DATE
           )) AS day
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM records)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT * EXCLUDE (payload, ingested_at, doc, filled, part, day),
       if(part[1] <> '', 'odi:' || part[1], 'hash:' || sha256(concat_ws(
           '|', upper(part[2]), upper(part[3]), part[4], upper(part[5]), part[6], part[7]
       ))) AS complaint_pk,
       'nhtsa' AS source,
       coalesce(filled[10], doc ->> 'odi_number') AS source_id,
       source_id AS odi_number,
       coalesce(filled[2], doc ->> 'make') AS make,
       coalesce(filled[3], doc ->> 'model') AS model,
       try_cast(regexp_extract(if(filled[4] IS NULL, doc ->> 'Year', part[4]), '^\d+$') AS INT)
           AS model_year,
       coalesce(filled[5], doc ->> 'component') AS component,
       day[8] AS incident_date,
       day[6] AS received_date,
       coalesce(filled[9], doc ->> 'state') AS state,
       NULL::TIMESTAMPTZ AS source_updated_at,
       ingested_at,
       payload AS raw_payload
FROM chosen
