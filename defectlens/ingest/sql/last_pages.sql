-- The last response for each page, with its records or the reason why a scan would stop there.
SELECT DISTINCT ON (run_id, page_offset)
       run_id, page_offset,
       if(json_type(try_cast(body AS JSON)) = 'ARRAY', try_cast(body AS JSON) -> '$[*]', NULL) AS items,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN items IS NULL THEN 'bad_body'
            WHEN len(list_filter(items, lambda it: json_type(it) = 'OBJECT')) < len(items)
                THEN 'bad_body'
            WHEN len(items) = 0 THEN 'complete'
       END AS outcome
FROM recall_pages
ORDER BY run_id, page_offset, response_id DESC
