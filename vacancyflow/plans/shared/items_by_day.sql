-- uses: page_items
SELECT run_date AS batch, record FROM page_items
