-- uses: paid
SELECT region_name, experience, count(*) AS row_count, quantile_cont(average_salary, 0.1) AS p10,
       quantile_cont(average_salary, 0.5) AS median, quantile_cont(average_salary, 0.9) AS p90
FROM paid GROUP BY ALL
