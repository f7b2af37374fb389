SELECT dump_date, id, name, employer.name AS employer_name, area.name AS region_name, salary."from" + 0 AS salary_from,
       salary."to" + 0 AS salary_to, salary.currency AS currency, published_at
FROM raw_vacancies
