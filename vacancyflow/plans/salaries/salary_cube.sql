-- uses: cleaned
SELECT region_name, experience, employment, count(*) AS row_count, count(DISTINCT vacancy_id) AS vacancy_count,
       avg(average_salary) AS average_salary, min(average_salary) AS min_salary, max(average_salary) AS max_salary
FROM cleaned GROUP BY CUBE (region_name, experience, employment) HAVING count(*) > 0
