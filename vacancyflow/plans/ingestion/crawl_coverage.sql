-- uses: search_completeness
SELECT run_date, tag, count(*) AS search_count, count(*) FILTER (outcome != 'complete') AS failed_count,
       max(page_count) AS best_pages, failed_count < search_count AS covered
FROM search_completeness
JOIN (SELECT search_id, min(run_date) AS run_date FROM search_pages GROUP BY search_id) USING (search_id)
GROUP BY run_date, tag
