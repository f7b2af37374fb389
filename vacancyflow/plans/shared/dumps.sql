-- The dumps in order.
SELECT dump_date, row_number() OVER (ORDER BY dump_date) AS number,
       lag(dump_date) OVER (ORDER BY dump_date) AS previous_date
FROM (SELECT DISTINCT dump_date FROM raw_vacancies)
