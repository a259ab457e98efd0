-- The make and date fields of the first record on each run's first page.
-- uses: last_pages
SELECT run_id, len(items)::INT AS page_records,
       if(list_contains(names, 'manufacturer') AND NOT list_contains(names, 'make'),
          'manufacturer', 'make') AS make_field,
       list_filter(['report_received_date', 'report_receive_date', 'recall_date', 'date'],
                   lambda name: list_contains(names, name))[1] AS date_field
FROM (SELECT *, json_keys(items[1]) AS names FROM last_pages)
WHERE page_offset = 0 AND coalesce(outcome, 'complete') = 'complete'
