-- Each complaint's earlier recalls, and the last of them.
-- uses: recall_cases, complaint_cases
SELECT complaint_pk, filed.brand, filed.component, received_date,
       count(recall_pk) AS prior_recalls,
       first(recall_pk ORDER BY report_date DESC, recall_pk) AS recall_pk,
       min(received_date - report_date)::INT AS days_since_recall
FROM complaint_cases filed
LEFT JOIN recall_cases prior
  ON prior.brand = filed.brand AND prior.component = filed.component AND report_date <= received_date
GROUP BY ALL
