-- uses: search_hits
WITH sets AS (
    SELECT tag, id, count(*) OVER (PARTITION BY tag) AS size
    FROM (SELECT DISTINCT tag, id FROM search_hits WHERE id != '')
)
SELECT a.tag AS tag_a, b.tag AS tag_b, a.size AS count_a, b.size AS count_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets AS a JOIN sets AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.size, b.size
