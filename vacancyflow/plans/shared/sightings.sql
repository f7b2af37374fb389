-- Each id once per dump that holds it.
SELECT DISTINCT id, dump_date FROM raw_vacancies WHERE id != ''
