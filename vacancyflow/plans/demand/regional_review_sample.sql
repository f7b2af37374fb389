-- uses: cleaned
SELECT region_name, vacancy_id, count(*) OVER (PARTITION BY region_name) AS population,
       population / least(population, 20) AS weight
FROM (SELECT DISTINCT region_name, vacancy_id FROM cleaned)
QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY sha256(vacancy_id::VARCHAR)) <= 20
