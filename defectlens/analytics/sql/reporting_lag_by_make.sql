-- Quantiles of the days to filing and to first load, per make.
-- uses: stg_complaints
WITH lags AS (
    SELECT upper(make) AS make, unnest(['filing', 'loading']) AS lag_kind,
           unnest([received_date - incident_date, loaded_on - received_date])::INT AS days
    FROM stg_complaints
    JOIN (
        SELECT complaint_pk, make_timestamp(epoch_us(min(ingested_at)))::DATE AS loaded_on
        FROM raw_complaints
        GROUP BY ALL
    ) USING (complaint_pk)
    WHERE make IS NOT NULL
)
SELECT make, lag_kind, count(*) AS complaints,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(days) AS max_days
FROM lags
WHERE days >= 0
GROUP BY ALL
