-- The records that survive cleaning the whole history as one batch.
-- uses: distinct_records AS records, derived
SELECT * FROM derived WHERE kept
