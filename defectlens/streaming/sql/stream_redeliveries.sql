-- The complaints that were delivered more than once.
-- uses: key_complaint_records
SELECT complaint_pk, count(*) AS deliveries, count(DISTINCT payload) AS distinct_payloads,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       max(record_id) AS last_record_id
FROM complaint_feed JOIN key_complaint_records USING (record_id)
GROUP BY ALL
HAVING deliveries > 1
