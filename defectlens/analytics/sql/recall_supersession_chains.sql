-- Each recall's origin, found by walking down from the recalls without a parent.
-- uses: stg_recalls
WITH RECURSIVE linked AS (
    SELECT child.recall_pk, child.report_date, parent.recall_pk AS parent_pk
    FROM (SELECT *, try_cast(raw_payload AS JSON) -> 'supersedes' AS named FROM stg_recalls) child
    LEFT JOIN stg_recalls parent
      ON parent.recall_pk = if(json_type(named) = 'VARCHAR', 'nhtsa:' || trim(named ->> '$', ' '), NULL)
), traced AS (
    SELECT recall_pk, recall_pk AS origin_pk, 0 AS depth, report_date AS origin_date
    FROM linked
    WHERE parent_pk IS NULL
    UNION ALL
    SELECT linked.recall_pk, origin_pk, depth + 1, origin_date
    FROM traced JOIN linked ON linked.parent_pk = traced.recall_pk
)
SELECT recall_pk, parent_pk, origin_pk, depth, (report_date - origin_date)::INT AS days_since_origin
FROM linked LEFT JOIN traced USING (recall_pk)
