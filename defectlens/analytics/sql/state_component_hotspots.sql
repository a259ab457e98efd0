-- Mentions per state and component against those expected by chance.
-- uses: component_mentions
SELECT *,
       sum(mentions) OVER (PARTITION BY state) * sum(mentions) OVER (PARTITION BY component)
           / sum(mentions) OVER () AS expected,
       mentions / expected AS ratio
FROM (
    SELECT upper(state) AS state, component, count(*) AS mentions
    FROM component_mentions
    WHERE state IS NOT NULL
    GROUP BY ALL
)
