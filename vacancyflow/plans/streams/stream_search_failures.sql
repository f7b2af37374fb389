SELECT time_bucket(INTERVAL 10 MINUTE, make_timestamp(epoch_us(fetched_at))) AS interval_start,
       count(*) AS request_count,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failure_count,
       count(*) FILTER (status IS NULL) AS timeout_count,
       failure_count / request_count AS failure_share
FROM (SELECT DISTINCT search_id, page, status, fetched_at FROM search_pages)
GROUP BY interval_start
