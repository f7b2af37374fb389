WITH days AS (
    SELECT min(area.name) AS region_name, min(dump_date) AS first_day, max(dump_date) AS last_day,
           unnest(generate_series(min(dump_date), max(dump_date), INTERVAL 1 DAY))::DATE AS open_date
    FROM raw_vacancies WHERE id != '' GROUP BY id
)
SELECT region_name, open_date, count(*) AS open_count, count(*) FILTER (open_date = first_day) AS opened,
       count(*) FILTER (open_date = last_day) AS closing
FROM days GROUP BY ALL
