-- uses: flat_rows
SELECT region_name,
       (row_number() OVER (PARTITION BY region_name ORDER BY vacancy_count DESC, vacancy_name))::INT AS position,
       vacancy_name, vacancy_count, vacancy_count / sum(vacancy_count) OVER (PARTITION BY region_name) AS share
FROM (SELECT region_name, name AS vacancy_name, count(DISTINCT id) AS vacancy_count
      FROM flat_rows WHERE id != '' AND name != '' AND region_name != '' GROUP BY ALL)
QUALIFY position <= 10
