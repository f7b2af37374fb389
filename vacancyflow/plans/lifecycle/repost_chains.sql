-- uses: flat_rows
WITH listings AS (
    SELECT employer_id, name, area_id, id, min(dump_date) AS first_day, max(dump_date) AS last_day
    FROM flat_rows WHERE id != '' AND employer_id != '' AND name != '' AND area_id != '' GROUP BY ALL
), starts AS (
    SELECT *, coalesce(first_day - max(last_day) OVER (PARTITION BY employer_id, name, area_id ORDER BY first_day, id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 14, true) AS starts_chain
    FROM listings
), chains AS (
    SELECT *, sum(starts_chain::INT) OVER (PARTITION BY employer_id, name, area_id ORDER BY first_day, id) AS chain
    FROM starts
)
SELECT employer_id, name, area_id, max(id) FILTER (starts_chain) AS first_id, count(*) AS listing_count,
       min(first_day) AS first_seen, max(last_day) AS last_seen
FROM chains GROUP BY employer_id, name, area_id, chain HAVING count(*) > 1
