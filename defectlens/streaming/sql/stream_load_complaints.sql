-- The stream ends in the same table as one batch load.
-- uses: load_complaints
FROM load_complaints
