WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda it: regexp_matches(it, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS opening,
        unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, opening FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT opening + step) AS n FROM repeated, range(5) steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
