-- uses: publications
WITH moments AS (
    SELECT DISTINCT id, published_ts, timezone('Europe/Moscow', timezone('UTC', published_ts)) AS clock
    FROM publications
), week AS (
    SELECT weekday::INT AS weekday, unnest(range(24))::INT AS hour FROM range(1, 8) AS days(weekday)
)
SELECT weekday, hour, count(id) AS publication_count, count(id) / nullif(sum(count(id)) OVER (), 0) AS share
FROM week LEFT JOIN moments ON isodow(clock) = weekday AND hour(clock) = hour
GROUP BY weekday, hour
