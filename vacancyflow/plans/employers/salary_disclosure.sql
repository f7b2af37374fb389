-- uses: flat_rows
WITH vacancies AS (
    SELECT employer_id, max(coalesce(salary_from > 0 AND NOT isnan(salary_from), false)::INT
                            + coalesce(salary_to > 0 AND NOT isnan(salary_to), false)::INT) AS bounds
    FROM flat_rows WHERE id != '' AND employer_id != '' GROUP BY employer_id, id
)
SELECT employer_id, count(*) AS vacancy_count, count(*) FILTER (bounds = 2) AS both_bounds,
       count(*) FILTER (bounds = 1) AS one_bound, count(*) FILTER (bounds = 0) AS no_bound,
       (both_bounds + one_bound) / vacancy_count AS disclosed_share
FROM vacancies GROUP BY employer_id
