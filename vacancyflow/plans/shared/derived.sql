-- `records` with the cleaned columns, and whether the cleaning keeps them.
-- uses: read_rates, timed
WITH bounds AS (
    SELECT timed.*, coalesce(rates.rate, 1) AS rate,
           CASE WHEN NOT isnan(salary_from) THEN salary_from END AS low,
           CASE WHEN NOT isnan(salary_to) THEN salary_to END AS high
    FROM timed LEFT JOIN read_rates AS rates ON rates.rate_date = DATE '2023-10-01' AND rates.currency = timed.currency
), amounts AS (
    SELECT *, CASE WHEN low IS NULL AND high IS NULL THEN NULL
                   WHEN low != 0 AND high != 0 THEN (low + high) / 2
                   WHEN low != 0 THEN low
                   WHEN high != 0 THEN high
                   ELSE 0 END AS amount
    FROM bounds
), cleaned_columns AS (
    SELECT *,
           CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(id AS BIGINT) END AS vacancy_id,
           name AS vacancy_name,
           amount * rate AS lenient_salary,
           CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN amount * rate END AS average_salary,
           CASE WHEN experience_label = 'Нет опыта' THEN '0'
                WHEN experience_label LIKE '%От%' AND experience_label LIKE '%до%' OR experience_label LIKE '%Более%'
                THEN regexp_extract(experience_label, '[0-9]+') END AS experience,
           published_at AS publish_date,
           ((day(published_ts) - 1) % 7 + 1)::INT AS day_of_week, hour(published_ts)::INT AS hour,
           day(published_ts)::INT AS day, month(published_ts)::INT AS month, year(published_ts)::INT AS year
    FROM amounts
), checks AS (
    SELECT *, list_filter([
        CASE WHEN vacancy_id IS NULL THEN 'vacancy_id' END,
        CASE WHEN vacancy_name IS NULL THEN 'vacancy_name' END,
        CASE WHEN employer_name IS NULL THEN 'employer_name' END,
        CASE WHEN region_name IS NULL THEN 'region_name' END,
        CASE WHEN average_salary IS NULL OR isnan(average_salary) THEN 'average_salary' END,
        CASE WHEN experience IS NULL THEN 'experience' END,
        CASE WHEN employment IS NULL THEN 'employment' END,
        CASE WHEN published_ts IS NULL THEN 'publish_date' END
    ], lambda name: name IS NOT NULL) AS failed
    FROM cleaned_columns
)
SELECT *, len(failed) = 0 AS kept FROM checks
