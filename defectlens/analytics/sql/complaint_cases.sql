-- The complaints with a brand, a component and a date.
-- uses: branded_events
SELECT complaint_pk, brand, component, received_date, model, model_year
FROM branded_events
WHERE NOT is_recall AND component IS NOT NULL
