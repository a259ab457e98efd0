-- The daily mart over the current records with their recoverable values filled in.
-- uses: recoverable_values
WITH fixes AS (
    SELECT feed, row_key, map(list(column_name), list(recovered_value)) AS fix
    FROM recoverable_values
    GROUP BY ALL
), raw_recalls AS (
    SELECT r.* REPLACE (coalesce(fix['report_date']::DATE, report_date) AS report_date)
    FROM latest_recalls AS r LEFT JOIN fixes ON feed = 'recalls' AND row_key = recall_pk
), raw_complaints AS (
    SELECT c.* REPLACE (
        coalesce(fix['model_year']::INT, model_year) AS model_year,
        coalesce(fix['component'], component) AS component,
        coalesce(fix['received_date']::DATE, received_date) AS received_date
    )
    FROM latest_complaints AS c LEFT JOIN fixes ON feed = 'complaints' AND row_key = complaint_pk
)
FROM (${daily_quality_kpis})
