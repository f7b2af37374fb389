-- uses: average_salary_by_city_profession, demand_by_city_profession, hiring_activity_by_weekday
SELECT 'average_salary_by_city_profession' AS mart, count(*) AS row_count, coalesce(sum(average_salary), 0) AS total
FROM average_salary_by_city_profession
UNION ALL
SELECT 'demand_by_city_profession', count(*), coalesce(sum(demand_count), 0) FROM demand_by_city_profession
UNION ALL
SELECT 'hiring_activity_by_weekday', count(*), coalesce(sum(vacancy_count), 0) FROM hiring_activity_by_weekday
