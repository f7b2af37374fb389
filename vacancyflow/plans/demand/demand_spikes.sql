-- uses: publications
WITH days AS (
    SELECT region_name, publish_day, count(DISTINCT id) AS vacancy_count
    FROM publications WHERE region_name != '' GROUP BY ALL
)
SELECT this.*, coalesce(sum(earlier.vacancy_count), 0) / 4 AS baseline
FROM days AS this
LEFT JOIN days AS earlier
    ON earlier.region_name = this.region_name AND this.publish_day - earlier.publish_day IN (7, 14, 21, 28)
WHERE this.publish_day >= (SELECT min(dump_date) + 28 FROM raw_vacancies) AND this.vacancy_count >= 5
GROUP BY this.region_name, this.publish_day, this.vacancy_count
HAVING this.vacancy_count > 2 * baseline
