-- Landed complaints with the latest recall of their brand and component in the year before.
-- uses: map_complaint_records, recall_cases
WITH landed AS (
    SELECT record_id, complaint_pk, coalesce(brand, upper(trim(make, ' '))) AS brand,
           regexp_replace(lower(trim(component, ' ')), '[[:space:]]+', ' ', 'g') AS component,
           received_date
    FROM map_complaint_records LEFT JOIN maker_names ON maker_name = upper(trim(make, ' '))
    WHERE trim(make, ' ') <> ''
)
SELECT DISTINCT ON (record_id) landed.*, recall_pk, report_date
FROM landed JOIN recall_cases USING (brand, component)
WHERE received_date - report_date BETWEEN 0 AND 365
ORDER BY record_id, report_date DESC, recall_pk
