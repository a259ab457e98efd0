-- The recalls with a brand, a component and a date.
-- uses: branded_events
SELECT recall_pk, brand, component, report_date
FROM branded_events
WHERE is_recall AND component IS NOT NULL
