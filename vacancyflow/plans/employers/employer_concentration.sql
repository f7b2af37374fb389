-- uses: flat_rows
WITH shares AS (
    SELECT region_name, employer_id, count(DISTINCT id) AS size,
           count(DISTINCT id) / sum(count(DISTINCT id)) OVER (PARTITION BY region_name) AS share
    FROM flat_rows WHERE id != '' AND employer_id != '' AND region_name != '' GROUP BY region_name, employer_id
)
SELECT region_name, count(*) AS employer_count, sum(size)::BIGINT AS vacancy_count, sum(share * share) AS concentration,
       first(employer_id ORDER BY size DESC, employer_id) AS top_employer_id, max(share) AS top_share
FROM shares GROUP BY region_name
