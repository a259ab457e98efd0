-- The periods in which each complaint's tracked values held.
WITH starts AS (
    SELECT *, struct_pack(make, model, model_year, component, received_date, state) AS tracked
    FROM raw_complaints
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY complaint_pk ORDER BY ingested_at)
)
SELECT complaint_pk, (row_number() OVER in_order)::INT AS version_no, unnest(tracked),
       ingested_at AS valid_from, lead(ingested_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY complaint_pk ORDER BY ingested_at)
