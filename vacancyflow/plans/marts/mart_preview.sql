-- uses: average_salary_by_city_profession
SELECT (row_number() OVER (ORDER BY vacancy_name, region_name))::INT AS position, *
FROM average_salary_by_city_profession
QUALIFY position <= 20
