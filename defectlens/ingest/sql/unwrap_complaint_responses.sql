-- The objects in each good response's results.
-- uses: good_responses
WITH listed AS (
    SELECT response_id,
           if((doc -> 'results')::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{}'),
              doc -> '$.results[*]', doc -> '$.Results[*]') AS items
    FROM good_responses
)
SELECT response_id, (position - 1)::INT AS record_no,
       list_unique(json_keys(item))::INT AS field_count, item::VARCHAR AS payload
FROM (SELECT response_id, generate_subscripts(items, 1) AS position, unnest(items) AS item FROM listed)
WHERE json_type(item) = 'OBJECT'
