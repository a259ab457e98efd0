-- The staged complaints with the values that only their payload holds.
-- uses: stg_complaints
SELECT * EXCLUDE (doc),
       list_filter(
           json_extract(doc, ['Summary', 'summary', 'Description']),
           lambda token: json_type(token) = 'VARCHAR' AND token::VARCHAR <> '""'
       )[1] ->> '$' AS narrative,
       if(json_type(doc, 'vin') = 'VARCHAR', nullif(upper(trim(doc ->> 'vin', ' ')), ''), NULL) AS vin,
       (doc ->> 'crash') IN ('true', 'Y') AS crash,
       (doc ->> 'fire') IN ('true', 'Y') AS fire,
       try_cast(regexp_extract(doc ->> 'injuries', '^\d{1,9}$') AS BIGINT) AS injuries,
       try_cast(regexp_extract(doc ->> 'deaths', '^\d{1,9}$') AS BIGINT) AS deaths,
       try_cast(regexp_extract(doc ->> 'mileage', '^\d{1,9}$') AS BIGINT) AS mileage
FROM (SELECT *, try_cast(raw_payload AS JSON) AS doc FROM stg_complaints)
