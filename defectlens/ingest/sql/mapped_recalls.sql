-- The JSON objects in a table `records` (with payload and ingested_at), in raw recall columns.
WITH chosen AS (
    SELECT *,
           list_transform(
               [['nhtsa_id', 'NHTSA_ID'], ['manufacturer', 'make'], ['component'],
                ['report_received_date', 'report_date'], ['subject']],
               lambda names: list_filter(
                   list_transform(names, lambda name: json_extract(doc, '$.' || name)),
                   lambda token: token::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{}')
               )[1] ->> '$'
           ) AS filled,
           list_transform(filled, lambda text: regexp_replace(
               coalesce(text, ''), '^[[:space:]\pZ\x85]+|[[:space:]\pZ\x85]+$', '', 'g'
           )) AS part
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM records)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT * EXCLUDE (payload, ingested_at, doc, filled, part),
       if(part[1] <> '', 'nhtsa:' || part[1],
          'hash:' || sha256(concat_ws('|', upper(part[2]), upper(part[3]), part[4], part[5])))
           AS recall_pk,
       'socrata' AS source,
       doc ->> 'nhtsa_id' AS source_id,
       coalesce(filled[2], doc ->> 'make') AS make,
       NULL::VARCHAR AS model,
       NULL::INT AS model_year,
       doc ->> 'component' AS component,
       try_cast(regexp_extract(left(part[4], 10), '^(?:0000.*|(\d{4}-\d\d?-\d\d?))$', 1) AS DATE)
           AS report_date,
       NULL::TIMESTAMPTZ AS source_updated_at,
       ingested_at,
       payload AS raw_payload
FROM chosen
