-- uses: publications
SELECT region_name, last_day, count(DISTINCT id) AS vacancy_count
FROM (SELECT region_name, id, publish_day + unnest(range(30))::INT AS last_day
      FROM (SELECT DISTINCT region_name, id, publish_day FROM publications WHERE region_name != ''))
GROUP BY ALL
