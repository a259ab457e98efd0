-- Each feed's records per UTC hour, and how many are unreadable, unnumbered or undated.
-- uses: map_recall_records, map_complaint_records
SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS records,
       count(*) - count(row_key) AS unreadable,
       count(*) FILTER (starts_with(row_key, 'hash:')) AS unnumbered,
       count(row_key) - count(day) AS undated
FROM (
    SELECT 'recalls' AS feed, fetched_at, recall_pk AS row_key, report_date AS day
    FROM recall_feed LEFT JOIN map_recall_records USING (record_id)
    UNION ALL
    SELECT 'complaints', fetched_at, complaint_pk, received_date
    FROM complaint_feed LEFT JOIN map_complaint_records USING (record_id)
)
GROUP BY ALL
