-- Complaints connected by equal car and incident date, or equal make, received date and narrative.
-- uses: complaint_details
WITH RECURSIVE links AS (
    SELECT complaint_pk AS one, min(complaint_pk) OVER (PARTITION BY vin, incident_date) AS other
    FROM complaint_details
    WHERE vin IS NOT NULL AND incident_date IS NOT NULL
    UNION
    SELECT complaint_pk, min(complaint_pk) OVER (PARTITION BY make, received_date, narrative)
    FROM complaint_details
    WHERE make IS NOT NULL AND received_date IS NOT NULL AND narrative IS NOT NULL
), edges AS (
    SELECT one, other FROM links WHERE one <> other
    UNION SELECT other, one FROM links WHERE one <> other
), reached(complaint_pk, smaller) AS (
    SELECT one, one FROM edges
    UNION
    SELECT other, smaller FROM reached JOIN edges ON one = complaint_pk WHERE smaller < other
)
SELECT complaint_pk, min(smaller) AS group_pk, count(*) OVER (PARTITION BY min(smaller)) AS group_size
FROM reached
GROUP BY complaint_pk
