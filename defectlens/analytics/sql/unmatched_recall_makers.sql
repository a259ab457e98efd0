-- Brands with recalls but no complaints, and the most complained-about brand within their name.
-- uses: staged_events
WITH totals AS (
    SELECT coalesce(brand, upper(make)) AS name,
           count(*) FILTER (is_recall) AS recalls, count(*) FILTER (NOT is_recall) AS complaints
    FROM staged_events LEFT JOIN maker_names ON maker_name = upper(make)
    WHERE make IS NOT NULL
    GROUP BY ALL
), worded AS (
    SELECT *, ' ' || array_to_string(regexp_extract_all(name, '[\pL\pM\pN]+'), ' ') || ' ' AS words
    FROM totals
)
SELECT maker.name AS maker_name, maker.recalls, known.name AS proposed_brand, known.complaints
FROM worded AS maker
LEFT JOIN worded AS known
    ON known.complaints > 0 AND known.words <> '  ' AND contains(maker.words, known.words)
WHERE maker.complaints = 0
QUALIFY row_number() OVER (PARTITION BY maker.name ORDER BY known.complaints DESC, known.name) = 1
