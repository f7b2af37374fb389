-- uses: walked_pages
SELECT search_id, page, run_date, tag, pages, len(items)::INT AS item_count FROM walked_pages
