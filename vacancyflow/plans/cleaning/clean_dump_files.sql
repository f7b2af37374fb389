-- uses: file_items AS items, distinct_json_records AS records, derived
SELECT batch AS dump_date, vacancy_id, vacancy_name, employer_name, region_name, average_salary, experience,
       employment, publish_date, day_of_week, hour, day, month, year
FROM derived WHERE kept
