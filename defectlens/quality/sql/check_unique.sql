-- Key values that repeat in the raw tables or the models.
-- uses: model_keys
SELECT *, count(*) AS occurrences
FROM (
    FROM model_keys
    UNION ALL SELECT 'raw_recalls', 'recall_pk', recall_pk FROM raw_recalls
    UNION ALL SELECT 'raw_complaints', 'complaint_pk', complaint_pk FROM raw_complaints
)
GROUP BY model_name, column_name, key_value
HAVING count(key_value) > 1
