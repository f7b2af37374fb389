-- uses: search_hits
WITH walks AS (
    SELECT search_id, count(*) AS page_count, bool_or(pages <= page) AS ended, max(found) FILTER (page = 0) AS found
    FROM walked_pages GROUP BY ALL
), hits AS (
    SELECT search_id, count(*) AS item_count, count(DISTINCT nullif(id, '')) AS vacancy_count
    FROM search_hits GROUP BY ALL
), searches AS (
    SELECT search_id, tag, coalesce(page_count, 0) AS page_count, coalesce(item_count, 0) AS item_count,
           coalesce(vacancy_count, 0) AS vacancy_count, found, ended
    FROM (SELECT search_id, min(tag) AS tag FROM search_pages GROUP BY ALL)
    LEFT JOIN walks USING (search_id) LEFT JOIN hits USING (search_id)
)
SELECT s.* EXCLUDE (ended),
       CASE WHEN ended THEN 'complete' WHEN p.page IS NULL THEN 'missing'
            WHEN p.status IS DISTINCT FROM 200 THEN 'bad_status' ELSE 'bad_body' END AS outcome
FROM searches AS s LEFT JOIN judged_pages AS p ON p.search_id = s.search_id AND p.page = s.page_count
