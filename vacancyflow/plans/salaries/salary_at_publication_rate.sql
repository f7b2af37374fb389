-- uses: cleaned
SELECT vacancy_id, publish_date, c.currency, average_salary, r.rate_date, coalesce(r.rate, 1) AS rate,
       amount * coalesce(r.rate, 1) AS dated_salary
FROM cleaned AS c
ASOF LEFT JOIN (SELECT * FROM read_rates WHERE rate IS NOT NULL) AS r
    ON r.currency = c.currency AND r.rate_date <= c.published_ts::DATE
