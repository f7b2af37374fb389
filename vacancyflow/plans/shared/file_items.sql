-- One row per record of a sound dump file.
-- uses: dump_file_audit
SELECT path, dump_date AS batch, unnest(content::JSON -> '$[*]') AS record
FROM (SELECT path, dump_date, CASE WHEN verdict = 'ok' THEN content END AS content
      FROM dump_file_audit JOIN dump_files USING (path))
