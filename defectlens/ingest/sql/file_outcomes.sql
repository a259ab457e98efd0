-- Each uploaded file's elements and what becomes of it.
SELECT file_id, arrived_at, try_cast(text AS JSON) -> '$[*]' AS items,
       CASE WHEN text = '' THEN 'blank'
            WHEN coalesce(len(items), 0) = 0 THEN 'rejected'
            WHEN len(list_filter(items, lambda it: json_type(it) = 'OBJECT')) < len(items)
                THEN 'rejected'
            WHEN list_has_any(json_keys(items[1]), ['nhtsa_id', 'manufacturer']) THEN 'recalls'
            ELSE 'complaints'
       END AS outcome
FROM (
    SELECT *, regexp_replace(
        coalesce(file_text, ''), '^[[:space:]\pZ\x85]+|[[:space:]\pZ\x85]+$', '', 'g'
    ) AS text
    FROM upload_files
)
