-- uses: cleaned
SELECT vacancy_name, region_name, count(*) AS demand_count FROM cleaned GROUP BY ALL
