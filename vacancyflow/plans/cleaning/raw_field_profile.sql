WITH fields AS (
    SELECT dump_date,
           unnest(['id', 'name', 'employer.name', 'area.name', 'salary.currency', 'experience.name', 'employment.name',
                   'published_at', 'snippet.requirement']) AS field,
           unnest([id, name, employer.name, area.name, salary.currency, experience.name, employment.name,
                   published_at, snippet.requirement]) AS text
    FROM raw_vacancies
)
SELECT dump_date, field, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count, count(DISTINCT text) AS distinct_count,
       max(length(text))::INT AS max_length
FROM fields GROUP BY ALL
