-- Episodes of three or more complaints with no gap of over seven days.
-- uses: fact_complaints
WITH days AS (
    SELECT vehicle_id, component_id, date_id, count(*) AS received
    FROM fact_complaints
    WHERE component_id IS NOT NULL
    GROUP BY ALL
), openings AS (
    FROM days
    QUALIFY coalesce(
        date_id - lag(date_id) OVER (PARTITION BY vehicle_id, component_id ORDER BY date_id) > 7, true
    )
)
SELECT vehicle_id, component_id, openings.date_id AS first_date, max(days.date_id) AS last_date,
       sum(days.received)::BIGINT AS complaints, count(*) AS active_days,
       first(days.date_id ORDER BY days.received DESC, days.date_id) AS peak_date
FROM days ASOF JOIN openings USING (vehicle_id, component_id, date_id)
GROUP BY ALL
HAVING complaints >= 3
