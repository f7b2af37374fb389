-- Every raw row with flat field names.
SELECT dump_date, id, name, employer.id AS employer_id, employer.name AS employer_name, area.id AS area_id,
       area.name AS region_name, salary."from" AS salary_from, salary."to" AS salary_to, salary.currency,
       experience.name AS experience_label, employment.name AS employment, published_at, snippet.requirement
FROM raw_vacancies
