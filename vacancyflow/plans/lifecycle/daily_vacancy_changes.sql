-- uses: sightings, dumps
WITH seen AS (
    SELECT id, number, lag(number) OVER life AS seen_before, lead(number) OVER life AS seen_after
    FROM sightings JOIN dumps USING (dump_date)
    WINDOW life AS (PARTITION BY id ORDER BY number)
)
SELECT dump_date, previous_date,
       (SELECT count(*) FROM seen WHERE number = d.number AND seen_before IS DISTINCT FROM number - 1) AS added,
       (SELECT count(*) FROM seen WHERE number + 1 = d.number AND seen_after IS DISTINCT FROM number + 1) AS removed,
       (SELECT count(*) FROM seen WHERE number = d.number AND seen_before = number - 1) AS kept,
       (SELECT count(*) FROM seen WHERE number = d.number AND seen_before < number - 1) AS returned
FROM dumps AS d
