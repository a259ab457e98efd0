-- The undated staged records, with the date text that was sent.
-- uses: staged_events
SELECT feed, row_key, make,
       if(date_text IS NULL, 'date_missing', 'date_unreadable') AS reason, date_text
FROM (
    SELECT if(is_recall, 'recalls', 'complaints') AS feed,
           coalesce(recall_pk, complaint_pk) AS row_key, make,
           list_filter(
               list_transform(
                   if(is_recall, ['report_received_date', 'report_date'],
                      ['DateReceived', 'date_received']),
                   lambda name: json_extract(try_cast(raw_payload AS JSON), '$.' || name)
               ),
               lambda token: token::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false', '[]', '{}')
           )[1] ->> '$' AS date_text
    FROM staged_events
    WHERE date_id IS NULL
)
