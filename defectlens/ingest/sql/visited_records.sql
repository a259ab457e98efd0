-- The records that each scan read before it stopped.
-- uses: last_pages, scan_outcomes
SELECT run_id, page_offset,
       (generate_subscripts(items, 1) - 1)::INT AS record_no,
       unnest(items)::VARCHAR AS payload,
       scan_outcomes.outcome
FROM last_pages JOIN scan_outcomes USING (run_id)
WHERE list_contains(range(0, stop_offset, 1000), page_offset)
