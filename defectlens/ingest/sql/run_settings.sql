-- Each run's settings after the defaults; model_year is null unless a vehicle can be looked up.
SELECT run_id, requested_at,
       if(regexp_matches(make, '[^[:space:]\pZ\x85]'), make, 'TESLA') AS make,
       if(regexp_matches(start_date, '[^[:space:]\pZ\x85]'), start_date, '2024-01-01') AS start_date,
       if(regexp_matches(end_date, '[^[:space:]\pZ\x85]'), end_date, '2024-12-31') AS end_date,
       model,
       (regexp_matches(model, '[^[:space:]\pZ\x85]')
           AND regexp_matches(model_year, '[^[:space:]\pZ\x85]')) IS NOT TRUE AS complaints_skipped,
       if(complaints_skipped, NULL, try_cast(
           regexp_extract(model_year, '^[[:space:]\pZ\x85]*(\d{1,9})[[:space:]\pZ\x85]*$', 1) AS INT
       )) AS model_year
FROM ingest_runs
