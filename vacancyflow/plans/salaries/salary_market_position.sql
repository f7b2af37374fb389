-- uses: paid
SELECT vacancy_id, vacancy_name, region_name, salary, count(*) OVER (PARTITION BY vacancy_name) AS peer_count,
       rank() OVER peers - 1 AS lower_count, percent_rank() OVER peers AS standing
FROM (SELECT *, round(average_salary) AS salary FROM paid)
WINDOW peers AS (PARTITION BY vacancy_name ORDER BY salary)
