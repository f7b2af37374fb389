-- uses: cleaned
SELECT isodow(published_ts)::INT AS weekday, count(*) AS vacancy_count FROM cleaned GROUP BY ALL
