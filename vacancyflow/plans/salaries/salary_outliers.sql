-- uses: paid
WITH quartiles AS (
    SELECT vacancy_name, experience, quantile_cont(average_salary, 0.25) AS q1,
           quantile_cont(average_salary, 0.75) AS q3
    FROM paid GROUP BY ALL HAVING count(*) >= 8
)
SELECT vacancy_id, vacancy_name, experience, average_salary, q1, q3,
       CASE WHEN average_salary < q1 THEN 'low' ELSE 'high' END AS side
FROM paid JOIN quartiles USING (vacancy_name, experience)
WHERE average_salary < q1 - 1.5 * (q3 - q1) - 0.01 OR average_salary > q3 + 1.5 * (q3 - q1) + 0.01
