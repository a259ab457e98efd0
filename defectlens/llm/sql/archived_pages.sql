WITH parts AS (
    SELECT page_id, coalesce(html, '') AS payload,
        regexp_extract(lower(coalesce(url, '')), '://(?:www\.)?([^/?#]*)/?([^?#]*)([^#]*)',
            ['host', 'path', 'query']) AS part
    FROM pages
), keyed AS (
    SELECT page_id, payload,
        CASE WHEN strlen(payload) >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to,
        concat(array_to_string(list_reverse(string_split(part.host, '.')), ','), ')/', part.path,
            '?' || nullif(array_to_string(list_sort(regexp_extract_all(part.query, '[?&]([^&]+)', 1)), '&'), '')
        ) AS url_key
    FROM parts
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    row_number() OVER (ORDER BY url_key, page_id) - 1 AS index_position
FROM keyed
