-- uses: items_by_tag AS items, distinct_json_records AS records, derived
SELECT batch AS tag, sum(copies)::BIGINT AS hit_count, count(DISTINCT nullif(id, '')) AS vacancy_count,
       count(*) FILTER (kept) AS cleaned_rows, avg(average_salary) FILTER (kept) AS average_salary
FROM derived GROUP BY batch
