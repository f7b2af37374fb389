-- uses: flat_rows AS records, derived
SELECT experience_label AS label, experience, count(*) AS row_count FROM derived GROUP BY ALL
