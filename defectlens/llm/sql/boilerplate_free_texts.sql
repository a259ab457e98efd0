WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), judged AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare,
        bare <> '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 10 AS removed
    FROM lines
)
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') END AS text,
    count(line) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
