-- The landed complaints in the raw table's columns.
WITH records AS (SELECT record_id, fetched_at AS ingested_at, payload FROM complaint_feed)
FROM (${mapped_complaints})
