-- Recalls and potentially affected vehicles per brand and year.
-- uses: branded_events
SELECT brand, year(report_date)::INT AS report_year,
       count(*) AS recalls,
       count(*) - count(size) AS unsized_recalls,
       coalesce(sum(size), 0)::BIGINT AS vehicles_affected,
       first(recall_pk ORDER BY size DESC, recall_pk) FILTER (size IS NOT NULL) AS largest_recall_pk
FROM (
    SELECT *, try_cast(
        regexp_extract(try_cast(raw_payload AS JSON) ->> 'potentially_affected', '^\d{1,9}$') AS INT
    ) AS size
    FROM branded_events
    WHERE is_recall
)
GROUP BY ALL
