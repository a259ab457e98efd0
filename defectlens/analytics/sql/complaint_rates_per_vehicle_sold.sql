-- Each vehicle's complaints per 10,000 sold.
-- uses: stg_complaints
SELECT upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model, model_year,
       count(complaint_pk) AS complaints, sum(units)::BIGINT AS vehicles_sold,
       if(vehicles_sold > 0, 10000 * complaints / vehicles_sold, NULL) AS complaints_per_10k
FROM (FROM stg_complaints UNION ALL BY NAME FROM vehicle_sales)
WHERE trim(make, ' ') <> '' AND trim(model, ' ') <> '' AND model_year IS NOT NULL
GROUP BY 1, 2, 3
