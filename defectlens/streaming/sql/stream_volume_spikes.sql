-- The stream ends in the daily volume of the latest versions.
-- uses: daily_volume
FROM daily_volume
