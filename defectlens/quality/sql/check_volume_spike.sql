-- The days with more than ten times the complaints of the day observed before.
-- uses: daily_volume
SELECT d, n, prev_n FROM daily_volume WHERE is_spike
