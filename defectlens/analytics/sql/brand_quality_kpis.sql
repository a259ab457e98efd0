-- Monthly counts per brand and component, with sums over twelve calendar months.
-- uses: branded_events
WITH counted AS (
    SELECT brand, component, date_trunc('month', date_id)::DATE AS month_start,
           count(*) FILTER (is_recall) AS recall_count,
           count(*) FILTER (NOT is_recall) AS complaint_count
    FROM branded_events
    WHERE component IS NOT NULL
    GROUP BY ALL
)
SELECT now.*,
       sum(past.recall_count)::BIGINT AS recalls_12m,
       sum(past.complaint_count)::BIGINT AS complaints_12m,
       now.complaint_count - coalesce(
           max(past.complaint_count) FILTER (date_diff('month', past.month_start, now.month_start) = 1),
           0
       ) AS complaint_growth
FROM counted now
JOIN counted past
  ON (past.brand, past.component) = (now.brand, now.component)
 AND date_diff('month', past.month_start, now.month_start) BETWEEN 0 AND 11
GROUP BY now.brand, now.component, now.month_start, now.recall_count, now.complaint_count
