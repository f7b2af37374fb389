-- uses: cleaned
WITH counts AS (
    SELECT vacancy_name, date_trunc('week', published_ts)::DATE AS week_start, count(DISTINCT vacancy_id) AS ids
    FROM cleaned GROUP BY ALL
), weeks AS (
    SELECT vacancy_name, week_start, coalesce(ids, 0) AS vacancy_count
    FROM (SELECT vacancy_name,
                 unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
          FROM counts GROUP BY vacancy_name)
    LEFT JOIN counts USING (vacancy_name, week_start)
)
SELECT *, lag(vacancy_count) OVER trend AS previous_count,
       vacancy_count / nullif(lag(vacancy_count) OVER trend, 0) AS growth,
       avg(vacancy_count) OVER (trend ROWS 3 PRECEDING) AS moving_average
FROM weeks
WINDOW trend AS (PARTITION BY vacancy_name ORDER BY week_start)
