-- uses: publications
SELECT region_name, date_trunc('hour', published_ts) AS hour_start, count(*) AS publication_count
FROM (SELECT DISTINCT id, region_name, published_ts FROM publications WHERE dump_date - publish_day <= 30)
GROUP BY ALL
