-- uses: cleaned
SELECT DISTINCT dump_date, vacancy_name, region_name,
       count(*) OVER (PARTITION BY dump_date, vacancy_name, region_name) AS new_rows,
       count(*) OVER so_far AS demand_count, avg(average_salary) OVER so_far AS average_salary
FROM cleaned
WINDOW so_far AS (PARTITION BY vacancy_name, region_name ORDER BY dump_date)
