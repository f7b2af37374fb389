SELECT dump_date, id, sum(copies)::BIGINT AS row_count, count(*) AS variant_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [area]) > 1 THEN 'area' END,
           CASE WHEN count(DISTINCT [employer]) > 1 THEN 'employer' END,
           CASE WHEN count(DISTINCT [employment]) > 1 THEN 'employment' END,
           CASE WHEN count(DISTINCT [experience]) > 1 THEN 'experience' END,
           CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
           CASE WHEN count(DISTINCT [professional_roles]) > 1 THEN 'professional_roles' END,
           CASE WHEN count(DISTINCT [published_at]) > 1 THEN 'published_at' END,
           CASE WHEN count(DISTINCT [salary]) > 1 THEN 'salary' END,
           CASE WHEN count(DISTINCT [snippet]) > 1 THEN 'snippet' END) AS differing_fields
FROM (SELECT *, count(*) AS copies FROM raw_vacancies WHERE id != '' GROUP BY ALL)
GROUP BY dump_date, id
HAVING count(*) > 1
