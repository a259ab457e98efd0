-- The ledger of a finished complaint backfill.
-- uses: key_complaint_records
SELECT batch_id,
       count(*) AS records,
       count(*) - count(complaint_pk) AS rejected,
       count(complaint_pk) AS loaded,
       count(DISTINCT complaint_pk) AS distinct_keys,
       count(*) FILTER (
           record_id IN (SELECT max(record_id) FROM key_complaint_records GROUP BY complaint_pk)
       ) AS rows_current
FROM complaint_feed LEFT JOIN key_complaint_records USING (record_id)
GROUP BY batch_id
