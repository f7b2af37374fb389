WITH RECURSIVE subtrees AS (
    SELECT area_id, area_id AS member FROM area_directory
    UNION
    SELECT subtrees.area_id, child.area_id FROM subtrees JOIN area_directory AS child ON child.parent_id = member
)
SELECT area_id, name, count(DISTINCT member) AS subtree_size, count(DISTINCT id) FILTER (member = area_id) AS own_count,
       count(DISTINCT id) AS total_count
FROM area_directory JOIN subtrees USING (area_id)
LEFT JOIN (SELECT DISTINCT id, area.id AS member FROM raw_vacancies WHERE id != '') USING (member)
GROUP BY area_id, name
