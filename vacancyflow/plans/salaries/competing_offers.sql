-- uses: flat_rows
WITH offers AS (
    SELECT DISTINCT id, employer_id, name AS vacancy_name, region_name, salary_from, salary_to
    FROM flat_rows
    WHERE id != '' AND employer_id != '' AND name != '' AND region_name != '' AND currency = 'RUR'
      AND salary_from > 0 AND salary_from <= salary_to AND isfinite(salary_to)
)
SELECT own.*,
       count(*) FILTER (rival.salary_from <= own.salary_to AND rival.salary_to >= own.salary_from) AS overlapping,
       count(*) FILTER (rival.salary_from > own.salary_to) AS higher,
       count(*) FILTER (rival.salary_to < own.salary_from) AS lower
FROM offers AS own
LEFT JOIN offers AS rival
    ON rival.vacancy_name = own.vacancy_name AND rival.region_name = own.region_name
    AND rival.employer_id != own.employer_id
GROUP BY ALL
