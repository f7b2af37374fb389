-- The records of all sound dump files as one batch.
-- uses: file_items
SELECT 0 AS batch, record FROM file_items
