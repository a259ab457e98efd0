-- The records of the accepted files.
-- uses: file_outcomes
SELECT file_id, (position - 1)::INT AS record_no, outcome AS kind,
       list_unique(json_keys(item))::INT AS field_count, item::VARCHAR AS payload
FROM (
    SELECT file_id, outcome, generate_subscripts(items, 1) AS position, unnest(items) AS item
    FROM file_outcomes
    WHERE outcome IN ('recalls', 'complaints')
)
