-- uses: daily_records AS records, derived
SELECT dump_date, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_records, count(*) FILTER (kept) AS cleaned_rows,
       count(*) FILTER (failed = ['average_salary'] AND NOT isnan(lenient_salary)) AS one_sided_lost,
       count(*) FILTER (kept) / count(*) AS kept_share
FROM derived GROUP BY dump_date
