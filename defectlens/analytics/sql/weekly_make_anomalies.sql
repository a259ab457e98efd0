-- Each make's weekly count against its twelve weeks before, quiet ones filled in as 0.
-- uses: stg_complaints
WITH weekly AS (
    SELECT upper(make) AS make, date_trunc('week', received_date)::DATE AS week_start,
           count(*) AS complaints
    FROM stg_complaints
    WHERE make IS NOT NULL AND received_date IS NOT NULL
    GROUP BY ALL
), scored AS (
    FROM weekly QUALIFY week_start - min(week_start) OVER (PARTITION BY make) >= 84
)
SELECT now.make, now.week_start, now.complaints,
       avg(coalesce(past.complaints, 0)) AS baseline_mean,
       stddev_samp(coalesce(past.complaints, 0)) AS baseline_sd,
       (now.complaints - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM (SELECT *, week_start - unnest(range(7, 85, 7))::INT AS earlier FROM scored) now
LEFT JOIN weekly past ON past.make = now.make AND past.week_start = now.earlier
GROUP BY now.make, now.week_start, now.complaints
