-- One row per item of a walked page.
-- uses: walked_pages
SELECT search_id, page, run_date, tag, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS record
FROM walked_pages
