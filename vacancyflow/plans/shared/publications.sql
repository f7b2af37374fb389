-- The raw rows with an id and a readable time of publication.
-- uses: flat_rows AS records, timed
SELECT *, published_ts::DATE AS publish_day FROM timed WHERE id != '' AND published_ts IS NOT NULL
