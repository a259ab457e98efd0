-- The latest complaints with cleaned text.
-- uses: latest_complaints
SELECT complaint_pk, source, source_id,
       nullif(trim(COLUMNS('^(odi_number|make|model)$'), ' '), '') AS '\0',
       model_year,
       nullif(trim(component, ' '), '') AS component_raw,
       array_to_string(regexp_split_to_array(lower(component_raw), '[[:space:]]+'), ' ')
           AS component_norm,
       incident_date, received_date,
       nullif(trim(state, ' '), '') AS state,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at,
       raw_payload
FROM latest_complaints
