-- Twenty alternating fits of vehicle rates and age factors over every vehicle's cells.
-- uses: stg_complaints
WITH RECURSIVE cells AS (
    SELECT make, model, model_year, seen_in - model_year AS age,
           count(*) FILTER (year(received_date) = seen_in) AS received
    FROM (SELECT *, unnest(range(2021, 2025)) AS seen_in FROM stg_complaints)
    WHERE make IS NOT NULL AND model IS NOT NULL AND age BETWEEN 0 AND 30
    GROUP BY make, model, model_year, age
    QUALIFY sum(received) OVER (PARTITION BY make, model, model_year) > 0
), fits AS (
    SELECT *, 0 AS iteration, NULL::DOUBLE AS rate, 1::DOUBLE AS factor FROM cells
    UNION ALL
    SELECT * REPLACE (sum(received) OVER same_age / sum(rate) OVER same_age AS factor)
    FROM (
        SELECT * REPLACE (
            iteration + 1 AS iteration, sum(received) OVER vehicle / sum(factor) OVER vehicle AS rate
        )
        FROM fits
        WHERE iteration < 20
        WINDOW vehicle AS (PARTITION BY make, model, model_year)
    )
    WINDOW same_age AS (PARTITION BY age)
)
SELECT make, model, model_year,
       count(*)::INT AS years_observed, sum(received)::BIGINT AS complaints, max(rate) AS adjusted_rate
FROM fits
WHERE iteration = 20
GROUP BY ALL
