-- uses: page_items AS items, json_fields
SELECT search_id, page, position, run_date, tag,
       row_number() OVER (PARTITION BY search_id ORDER BY page, position) AS hit_rank, id, name
FROM json_fields
