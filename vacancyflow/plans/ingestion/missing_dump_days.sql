-- uses: dump_file_audit
WITH spans AS (
    SELECT folder, unnest(generate_series(min(dump_date), max(dump_date), INTERVAL 1 DAY))::DATE AS dump_date
    FROM dump_file_audit WHERE dump_date IS NOT NULL GROUP BY folder
), missing AS (
    SELECT folder, dump_date, count(verdict) AS files,
           dump_date - (row_number() OVER (PARTITION BY folder ORDER BY dump_date))::INT AS run
    FROM spans LEFT JOIN dump_file_audit USING (folder, dump_date)
    GROUP BY folder, dump_date
    HAVING count(*) FILTER (verdict = 'ok') = 0
)
SELECT folder, min(dump_date) AS gap_start, max(dump_date) AS gap_end, count(*)::INT AS gap_days,
       sum(files)::BIGINT AS unusable_files
FROM missing GROUP BY folder, run
