-- The change in complaints around each recall, against that on other brands' same component.
-- uses: recall_cases, complaint_cases
WITH counts AS (
    SELECT recall_pk, r.brand, component, report_date,
           count(*) FILTER (c.brand = r.brand AND received_date < report_date) AS complaints_before,
           count(*) FILTER (c.brand = r.brand AND received_date >= report_date) AS complaints_after,
           count(*) FILTER (c.brand <> r.brand AND received_date < report_date) AS others_before,
           count(*) FILTER (c.brand <> r.brand AND received_date >= report_date) AS others_after
    FROM recall_cases AS r
    LEFT JOIN (SELECT brand, component AS part, received_date FROM complaint_cases) AS c
        ON part = component AND received_date - report_date BETWEEN -90 AND 89
    GROUP BY ALL
)
SELECT *,
       (complaints_after + 0.5) / (nullif(complaints_before, 0) + 0.5)
           / ((others_after + 0.5) / (others_before + 0.5)) AS rate_ratio,
       ln(rate_ratio) / sqrt(1 / (complaints_before + 0.5) + 1 / (complaints_after + 0.5)
           + 1 / (others_before + 0.5) + 1 / (others_after + 0.5)) AS z_score,
       (report_date - 90 >= (SELECT min(received_date) FROM complaint_cases)
           AND report_date + 89 <= (SELECT max(received_date) FROM complaint_cases)
       ) IS NOT TRUE AS is_cut_short
FROM counts
