-- Per component, the Kaplan-Meier curve from first complaint to recall up to the end of 2024.
-- uses: recall_cases, complaint_cases
WITH cases AS (
    SELECT brand, component, opened,
           min(report_date) FILTER (report_date BETWEEN opened AND DATE '2024-12-31') AS closed,
           coalesce(closed, DATE '2024-12-31') - opened AS duration
    FROM (SELECT brand, component, min(received_date) AS opened FROM complaint_cases GROUP BY ALL)
    LEFT JOIN recall_cases USING (brand, component)
    WHERE opened <= DATE '2024-12-31'
    GROUP BY brand, component, opened
), steps AS (
    SELECT component, days_open,
           count(*) FILTER (duration >= days_open) AS at_risk,
           count(closed) FILTER (duration = days_open) AS recalled
    FROM (SELECT DISTINCT component, duration::INT AS days_open FROM cases WHERE closed IS NOT NULL)
    JOIN cases USING (component)
    GROUP BY ALL
)
SELECT *, product(1 - recalled / at_risk) OVER (PARTITION BY component ORDER BY days_open)
              AS share_unrecalled
FROM steps
