-- Each month's ten series with the highest peak of growth.
-- uses: daily_quality_kpis
WITH peaks AS (
    SELECT date_trunc('month', date_id)::DATE AS month_start, vehicle_id, component_id, component,
           max(complaints_7d_growth) AS peak_growth,
           first(date_id ORDER BY complaints_7d_growth DESC, date_id) AS peak_date
    FROM daily_quality_kpis
    WHERE make IS NOT NULL AND component_id IS NOT NULL AND complaints_7d_growth > 0
    GROUP BY ALL
)
SELECT month_start,
       (row_number() OVER (
           PARTITION BY month_start ORDER BY peak_growth DESC, vehicle_id, component_id
       ))::INT AS rank_no,
       * EXCLUDE (month_start)
FROM peaks
QUALIFY rank_no <= 10
