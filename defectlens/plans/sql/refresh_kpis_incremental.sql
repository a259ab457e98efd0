-- The mart rows that loading both feeds removes and adds.
-- uses: feeds_to_kpis, daily_quality_kpis
SELECT 'removed' AS change_type, * FROM (FROM daily_quality_kpis EXCEPT FROM feeds_to_kpis)
UNION ALL
SELECT 'added', * FROM (FROM feeds_to_kpis EXCEPT FROM daily_quality_kpis)
