-- uses: items_by_day AS items, distinct_json_records AS records, derived
SELECT batch AS run_date, vacancy_name, region_name, avg(average_salary) AS average_salary, count(*) AS demand_count
FROM derived WHERE kept GROUP BY ALL
