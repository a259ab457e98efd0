-- Every threshold tried in turn against all pairs of a signal and a later recall.
-- uses: daily_quality_kpis, recall_cases
WITH signals AS (
    SELECT row_number() OVER (ORDER BY date_id, vehicle_id, make, component) AS signal, date_id,
           component, coalesce(brand, upper(make)) AS brand, complaints_7d_growth AS growth
    FROM daily_quality_kpis LEFT JOIN maker_names ON maker_name = upper(make)
    WHERE make IS NOT NULL AND component IS NOT NULL AND complaints_7d_growth > 0
      AND (SELECT max(report_date) FROM recall_cases) - date_id >= 180
), tried AS (
    SELECT threshold, signal, recall_pk, report_date - date_id AS lead_days
    FROM (SELECT DISTINCT growth AS threshold FROM signals) JOIN signals AS s ON growth >= threshold
    LEFT JOIN recall_cases AS r
        ON r.brand = s.brand AND r.component = s.component AND report_date - date_id BETWEEN 1 AND 180
), leads AS (
    SELECT threshold, avg(longest) AS mean_lead_days
    FROM (SELECT threshold, recall_pk, max(lead_days) AS longest FROM tried GROUP BY ALL) GROUP BY ALL
)
SELECT threshold, count(DISTINCT signal) AS alerts,
       count(DISTINCT signal) FILTER (recall_pk IS NOT NULL) AS alerts_confirmed,
       count(DISTINCT recall_pk) AS recalls_foretold,
       count(DISTINCT recall_pk) / (SELECT count(*) FROM recall_cases) AS share_foretold,
       mean_lead_days
FROM tried JOIN leads USING (threshold) GROUP BY threshold, mean_lead_days
