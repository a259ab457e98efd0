-- The stream ends in the same mart as a full build.
-- uses: daily_quality_kpis
FROM daily_quality_kpis
