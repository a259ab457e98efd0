-- Complaints per received date, against the previous observed date.
-- uses: latest_complaints
SELECT received_date AS d, count(*) AS n, lag(count(*)) OVER (ORDER BY received_date) AS prev_n,
       (n / prev_n > 10) IS TRUE AS is_spike
FROM latest_complaints
GROUP BY received_date
HAVING received_date IS NOT NULL
