-- uses: publications
WITH pauses AS (
    SELECT *, published_ts > lag(published_ts) OVER (PARTITION BY employer_id ORDER BY published_ts)
                             + INTERVAL 30 MINUTE AS paused
    FROM (SELECT DISTINCT employer_id, id, published_ts FROM publications WHERE employer_id != '')
)
SELECT employer_id, min(published_ts) AS session_start, max(published_ts) AS session_end, count(*) AS publication_count
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY employer_id ORDER BY published_ts) AS session FROM pauses)
GROUP BY employer_id, session
