-- uses: flat_rows
SELECT id, name, employer_name, region_name, salary_from, salary_to, currency, published_at,
       min(dump_date) OVER (PARTITION BY id) AS first_seen, dump_date AS last_seen
FROM flat_rows
WHERE id != ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dump_date DESC, published_at DESC NULLS LAST,
    salary_from DESC NULLS LAST, salary_to DESC NULLS LAST, currency DESC NULLS LAST, name DESC NULLS LAST,
    employer_name DESC NULLS LAST, region_name DESC NULLS LAST) = 1
