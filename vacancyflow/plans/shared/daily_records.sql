-- One flat row per dump and distinct record, with its number of copies.
SELECT dump_date, copies, id, name, employer.name AS employer_name, area.name AS region_name,
       salary."from" AS salary_from, salary."to" AS salary_to, salary.currency,
       experience.name AS experience_label, employment.name AS employment, published_at
FROM (SELECT *, count(*) AS copies FROM raw_vacancies GROUP BY ALL)
