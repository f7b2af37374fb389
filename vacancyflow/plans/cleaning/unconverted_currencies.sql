-- uses: cleaned
SELECT c.currency,
       CASE WHEN coalesce(c.currency, '') = '' THEN 'no_code' WHEN r.currency IS NULL THEN 'unlisted'
            ELSE 'bad_rate' END AS reason,
       count(*) AS row_count, count(DISTINCT vacancy_id) AS vacancy_count, avg(average_salary) AS average_salary
FROM cleaned AS c LEFT JOIN read_rates AS r ON r.rate_date = DATE '2023-10-01' AND r.currency = c.currency
WHERE c.currency IS DISTINCT FROM 'RUR' AND r.rate IS NULL
GROUP BY ALL
