-- One flat row per distinct record, under the first dump that held it.
SELECT dump_date, id, name, employer.name AS employer_name, area.name AS region_name,
       salary."from" AS salary_from, salary."to" AS salary_to, salary.currency, salary.gross,
       experience.name AS experience_label, employment.name AS employment, published_at
FROM (SELECT * EXCLUDE (dump_date), min(dump_date) AS dump_date FROM raw_vacancies GROUP BY ALL)
