-- The latest recalls with cleaned text.
-- uses: latest_recalls
SELECT recall_pk, source, source_id,
       nullif(trim(COLUMNS('^(make|model)$'), ' '), '') AS '\0',
       model_year,
       nullif(trim(component, ' '), '') AS component_raw,
       array_to_string(regexp_split_to_array(lower(component_raw), '[[:space:]]+'), ' ')
           AS component_norm,
       report_date,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at,
       raw_payload
FROM latest_recalls
