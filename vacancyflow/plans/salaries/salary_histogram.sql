-- uses: cleaned
SELECT experience, band_start,
       count(*) FILTER (average_salary >= band_start
                        AND (average_salary < band_start + 25000 OR band_start = 500000)) AS row_count,
       count(*) FILTER (average_salary < band_start + 25000 OR band_start = 500000) / count(*) AS cumulative_share
FROM (SELECT experience, average_salary, unnest(generate_series(0, 500000, 25000)) AS band_start
      FROM cleaned WHERE average_salary >= 0)
GROUP BY ALL
