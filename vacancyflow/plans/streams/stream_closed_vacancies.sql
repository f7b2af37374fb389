-- uses: sightings
SELECT id, dump_date AS last_seen, dump_date + 7 AS closed_on,
       lead(dump_date) OVER (PARTITION BY id ORDER BY dump_date) AS reopened_on
FROM sightings
QUALIFY coalesce(reopened_on > closed_on, true) AND closed_on <= (SELECT max(dump_date) FROM raw_vacancies)
