-- uses: paid
WITH compared AS (
    SELECT employer_name, average_salary,
           avg(average_salary) OVER (
               PARTITION BY vacancy_name, region_name, experience ORDER BY employer_name
               RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
           ) AS benchmark
    FROM paid
)
SELECT employer_name, count(*) AS row_count, count(benchmark) AS compared_rows,
       sum(average_salary) FILTER (benchmark IS NOT NULL) / sum(benchmark) AS premium
FROM compared GROUP BY employer_name
