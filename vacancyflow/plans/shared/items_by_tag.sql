-- uses: page_items
SELECT tag AS batch, record FROM page_items
