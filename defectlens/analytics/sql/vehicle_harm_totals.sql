-- Crashes, fires, injuries and deaths per vehicle.
-- uses: complaint_details
SELECT make, model, model_year,
       count(*) AS complaints, count(*) FILTER (crash) AS crashes, count(*) FILTER (fire) AS fires,
       coalesce(sum(injuries), 0)::BIGINT AS injuries, coalesce(sum(deaths), 0)::BIGINT AS deaths,
       count(*) FILTER (crash OR fire OR injuries > 0 OR deaths > 0) AS harmful_complaints
FROM complaint_details
WHERE make IS NOT NULL
GROUP BY ALL
