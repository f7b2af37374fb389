-- uses: dump_file_audit
SELECT path, dump_date, CASE WHEN epoch(modified_at) < epoch(TIMESTAMP '2023-11-15') THEN 1 ELSE 2 END AS landed_by,
       strlen(content) AS byte_count, sha256(content) AS content_sha256
FROM dump_file_audit JOIN dump_files USING (path)
WHERE dump_date IS NOT NULL
