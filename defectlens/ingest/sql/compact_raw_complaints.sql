-- Raw complaints per month, before and after keeping only the latest versions.
-- uses: latest_complaints
SELECT coalesce(strftime(received_date, '%Y-%m'), 'undated') AS received_month,
       count(*) FILTER (NOT kept) AS rows_before,
       count(*) FILTER (kept) AS rows_after,
       rows_before - rows_after AS rows_dropped,
       count(DISTINCT make) FILTER (kept) AS makes
FROM (SELECT *, false AS kept FROM raw_complaints UNION ALL SELECT *, true FROM latest_complaints)
GROUP BY received_month
