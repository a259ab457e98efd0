-- Matching complaints in the 90 days before and from each recall.
-- uses: recall_cases, complaint_cases
SELECT recall_pk, brand, component, report_date,
       count(*) FILTER (report_date - received_date BETWEEN 1 AND 90) AS complaints_before,
       count(*) FILTER (received_date - report_date BETWEEN 0 AND 89) AS complaints_after,
       (max(report_date - received_date) FILTER (received_date < report_date))::INT AS lead_days
FROM recall_cases LEFT JOIN complaint_cases USING (brand, component)
GROUP BY ALL
