-- uses: skill_mentions
WITH RECURSIVE supports AS (
    SELECT id, skill, count(*) OVER (PARTITION BY skill) / (SELECT count(DISTINCT id) FROM skill_mentions) AS support
    FROM skill_mentions
), subsets AS (
    SELECT id, skill AS skills, skill AS greatest_skill, 1 AS set_size, support AS expected FROM supports
    UNION ALL
    SELECT subsets.id, skills || ',' || skill, skill, set_size + 1, expected * support
    FROM subsets JOIN supports ON supports.id = subsets.id AND skill > greatest_skill
)
SELECT skills, set_size, count(*) AS vacancy_count,
       count(*) / (SELECT count(DISTINCT id) FROM skill_mentions) AS support,
       count(*) / (SELECT count(DISTINCT id) FROM skill_mentions) / max(expected) AS lift
FROM subsets GROUP BY skills, set_size
HAVING 200 * count(*) >= (SELECT count(DISTINCT id) FROM skill_mentions)
