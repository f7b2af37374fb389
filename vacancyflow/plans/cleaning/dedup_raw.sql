SELECT id, name, snippet.requirement, copies, first_seen, last_seen
FROM (SELECT * EXCLUDE (dump_date), count(*) AS copies, min(dump_date) AS first_seen, max(dump_date) AS last_seen
      FROM raw_vacancies GROUP BY ALL)
