-- One row per complaint and single component that it lists.
-- uses: stg_complaints
SELECT DISTINCT complaint_pk, make, model, model_year, state, trim(listed, ' ') AS component
FROM (SELECT *, unnest(string_split(component_norm, ',')) AS listed FROM stg_complaints)
WHERE component <> ''
