-- uses: daily_records AS records, derived
SELECT dump_date, vacancy_id, vacancy_name, employer_name, region_name, average_salary, experience, employment,
       publish_date, day_of_week, hour, day, month, year
FROM derived WHERE kept
