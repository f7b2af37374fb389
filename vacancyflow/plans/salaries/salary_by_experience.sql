-- uses: cleaned
SELECT vacancy_name, count(*) AS row_count,
       avg(average_salary) FILTER (experience = '0') AS salary_0,
       avg(average_salary) FILTER (experience = '1') AS salary_1,
       avg(average_salary) FILTER (experience = '3') AS salary_3,
       avg(average_salary) FILTER (experience = '6') AS salary_6,
       avg(average_salary) FILTER (experience NOT IN ('0', '1', '3', '6')) AS salary_other,
       salary_3 / nullif(salary_1, 0) AS growth
FROM cleaned GROUP BY vacancy_name
