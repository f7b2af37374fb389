-- uses: flat_rows AS records, timed
WITH zoned AS (
    SELECT DISTINCT published_at, published_ts, unnest(['UTC', 'Europe/Moscow', 'Europe/Berlin']) AS zone
    FROM timed WHERE published_at IS NOT NULL
)
SELECT published_at, zone, published_ts, ((day(clock) - 1) % 7 + 1)::INT AS day_of_week, hour(clock)::INT AS hour,
       day(clock)::INT AS day, month(clock)::INT AS month, year(clock)::INT AS year, isodow(clock)::INT AS weekday
FROM (SELECT *, timezone(zone, timezone('UTC', published_ts)) AS clock FROM zoned)
