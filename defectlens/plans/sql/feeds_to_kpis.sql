-- The daily mart over the raw tables as they are after both feeds are loaded.
-- uses: load_recalls, load_complaints
WITH raw_recalls AS (FROM load_recalls), raw_complaints AS (FROM load_complaints)
FROM (${daily_quality_kpis})
