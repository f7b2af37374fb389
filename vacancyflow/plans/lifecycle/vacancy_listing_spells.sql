-- uses: sightings, dumps
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY run))::INT AS spell, min(dump_date) AS first_seen,
       max(dump_date) AS last_seen, count(*)::INT AS dump_count,
       max(dump_date) = (SELECT max(dump_date) FROM dumps) AS still_open
FROM (SELECT id, dump_date, number - row_number() OVER (PARTITION BY id ORDER BY number) AS run
      FROM sightings JOIN dumps USING (dump_date))
GROUP BY id, run
