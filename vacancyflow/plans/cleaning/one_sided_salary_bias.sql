-- uses: distinct_records AS records, derived
SELECT *, lenient_salary / nullif(average_salary, 0) AS ratio
FROM (
    SELECT vacancy_name, count(*) FILTER (kept) AS cleaned_rows, count(*) FILTER (NOT kept) AS one_sided_rows,
           avg(average_salary) AS average_salary, avg(lenient_salary) AS lenient_salary
    FROM derived
    WHERE (kept OR failed = ['average_salary']) AND NOT isnan(lenient_salary)
    GROUP BY vacancy_name
)
