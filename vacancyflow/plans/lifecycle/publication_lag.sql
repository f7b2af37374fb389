-- uses: publications
SELECT lag_days, count(*) AS vacancy_count,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT (min(dump_date) - min(publish_day))::INT AS lag_days FROM publications GROUP BY id)
GROUP BY lag_days
