-- uses: cleaned
SELECT vacancy_id, vacancy_name, employer_name, region_name, average_salary, experience, employment, publish_date,
       day_of_week, hour, day, month, year
FROM cleaned
