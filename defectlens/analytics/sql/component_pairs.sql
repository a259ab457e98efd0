-- Components named in the same complaint, with their lift.
-- uses: component_mentions
WITH mentions AS (
    SELECT complaint_pk, component, count(*) OVER (PARTITION BY component) AS named
    FROM component_mentions
)
SELECT a.component AS component_a, b.component AS component_b,
       count(*) AS complaints_both, a.named AS complaints_a, b.named AS complaints_b,
       count(*) * (SELECT count(DISTINCT complaint_pk) FROM mentions) / (a.named * b.named) AS lift
FROM mentions a JOIN mentions b ON a.complaint_pk = b.complaint_pk AND a.component < b.component
GROUP BY a.component, b.component, a.named, b.named
