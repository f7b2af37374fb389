-- uses: cleaned
SELECT vacancy_name, region_name, count(*) AS demand_count, count(*) FILTER (gross) AS gross_rows,
       count(*) - count(gross) AS unmarked_rows, avg(average_salary) AS average_salary,
       avg(CASE WHEN gross THEN average_salary * 0.87 ELSE average_salary END) AS take_home_salary
FROM cleaned GROUP BY ALL
