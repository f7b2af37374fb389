-- uses: dump_file_audit
WITH days AS (
    SELECT dump_date, sum(record_count)::BIGINT AS record_count,
           bool_or(epoch(modified_at) < epoch(TIMESTAMP '2023-11-15')) AS early,
           bool_or(epoch(modified_at) >= epoch(TIMESTAMP '2023-11-15')) AS late
    FROM dump_file_audit JOIN dump_files USING (path) WHERE verdict = 'ok' GROUP BY dump_date
)
SELECT dump_date, record_count, CASE WHEN NOT early THEN 'added' WHEN late THEN 'replaced' ELSE 'kept' END AS change,
       (early AND late)::INTEGER AS old_copies
FROM days
