-- uses: flat_rows
WITH RECURSIVE names AS (
    SELECT DISTINCT employer_id, nullif(lower(trim(employer_name, ' ')), '') AS name
    FROM flat_rows WHERE employer_id != ''
), reached AS (
    SELECT DISTINCT employer_id, employer_id AS other FROM names
    UNION
    SELECT reached.employer_id, namesake.employer_id
    FROM reached JOIN names AS own ON own.employer_id = other JOIN names AS namesake ON namesake.name = own.name
), members AS (
    SELECT employer_id, min(other) AS group_id, count(*) AS account_count FROM reached GROUP BY employer_id
)
SELECT employer_id, group_id, account_count, vacancy_count
FROM members
JOIN (SELECT group_id, count(DISTINCT nullif(id, '')) AS vacancy_count
      FROM flat_rows JOIN members USING (employer_id) GROUP BY group_id) USING (group_id)
