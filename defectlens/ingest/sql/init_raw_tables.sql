-- Size and nulls of every column of the freshly filled raw tables.
-- uses: latest_recalls, latest_complaints
WITH counted AS (
    SELECT 'recalls' AS table_name, to_json(filled) AS filled, filled.recall_pk AS row_count
    FROM (SELECT count(COLUMNS(*)) FROM latest_recalls) filled
    UNION ALL
    SELECT 'complaints', to_json(filled), filled.complaint_pk
    FROM (SELECT count(COLUMNS(*)) FROM latest_complaints) filled
)
SELECT table_name, column_name, column_no::INT AS column_no,
       column_no = 1 OR column_name IN ('source', 'ingested_at', 'raw_payload') AS required,
       row_count,
       row_count - (filled ->> column_name)::BIGINT AS null_count
FROM counted, unnest(json_keys(filled)) WITH ORDINALITY AS names(column_name, column_no)
