WITH vacancies AS (
    SELECT min(experience.name) AS label, (max(dump_date) - min(dump_date) + 1)::INT AS duration,
           max(dump_date) = (SELECT max(dump_date) FROM raw_vacancies) AS still_open
    FROM raw_vacancies WHERE id != '' GROUP BY id
), endings AS (
    SELECT label, duration, (sum(count(*)) OVER (PARTITION BY label ORDER BY duration DESC))::BIGINT AS at_risk,
           count(*) FILTER (NOT still_open) AS closed, count(*) FILTER (still_open) AS censored
    FROM vacancies GROUP BY label, duration
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY label ORDER BY duration) AS survival FROM endings
