-- uses: cleaned
SELECT vacancy_name, region_name, count(*) AS demand_count, avg(average_salary) AS average_salary
FROM cleaned GROUP BY ALL
