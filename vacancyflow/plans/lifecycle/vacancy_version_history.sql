-- uses: flat_rows
WITH states AS (
    SELECT id, dump_date, name, salary_from, salary_to, currency, (name, salary_from, salary_to, currency) AS state
    FROM flat_rows
    WHERE id != ''
    QUALIFY row_number() OVER (PARTITION BY id, dump_date ORDER BY name DESC NULLS LAST, salary_from DESC NULLS LAST,
                                                           salary_to DESC NULLS LAST, currency DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY dump_date)
)
SELECT id, (row_number() OVER history)::INT AS version, name, salary_from, salary_to, currency,
       dump_date AS valid_from, lead(dump_date) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY dump_date)
