-- Each feed's top-level fields and their JSON types per month.
WITH objects AS (
    SELECT feed, date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS month_start,
           try_cast(payload AS JSON) AS doc,
           count(*) OVER (PARTITION BY feed, month_start) AS total
    FROM (
        SELECT 'recalls' AS feed, * FROM recall_feed
        UNION ALL SELECT 'complaints', * FROM complaint_feed
    )
    WHERE json_type(doc) = 'OBJECT'
), fields AS (
    SELECT feed, month_start, total,
           unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS stored_as
    FROM objects
)
SELECT feed, month_start, field_name,
       CASE WHEN stored_as = 'VARCHAR' THEN 'string'
            WHEN stored_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(stored_as)
       END AS json_type,
       count(*) AS records,
       count(*) / any_value(total) AS share
FROM fields
GROUP BY ALL
