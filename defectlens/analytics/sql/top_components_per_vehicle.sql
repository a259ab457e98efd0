-- Each vehicle's three most named components.
-- uses: component_mentions
SELECT make, model, model_year,
       (row_number() OVER (
           PARTITION BY make, model, model_year ORDER BY complaints DESC, component
       ))::INT AS rank_no,
       component, complaints, complaints / total AS share
FROM (
    SELECT make, model, model_year, component, count(*) AS complaints
    FROM component_mentions
    GROUP BY ALL
)
JOIN (SELECT make, model, model_year, count(*) AS total FROM stg_complaints GROUP BY ALL)
    USING (make, model, model_year)
QUALIFY rank_no <= 3
