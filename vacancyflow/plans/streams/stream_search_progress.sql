-- uses: search_completeness
SELECT search_id, page_count AS released_pages, item_count AS released_items,
       CASE outcome WHEN 'complete' THEN 'done' WHEN 'missing' THEN 'waiting' ELSE 'failed' END AS state
FROM search_completeness
