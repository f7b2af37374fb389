-- The sound pages that follow on from page 0, with no earlier page being the last.
-- uses: judged_pages
SELECT * FROM judged_pages
WHERE page >= 0 AND sound
WINDOW walk AS (PARTITION BY search_id ORDER BY page)
QUALIFY row_number() OVER walk = page + 1
    AND NOT coalesce(bool_or(pages <= page) OVER (walk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
