-- `records` with the UTC time of publication.
SELECT * EXCLUDE (parts),
       TRY_CAST(parts.day || ' ' || coalesce(nullif(parts.time, ''), '00:00:00') AS TIMESTAMP)
       - to_minutes(coalesce(
           TRY_CAST(parts.sign || parts.hours AS INT) * 60 + TRY_CAST(parts.sign || parts.minutes AS INT), 0
       )) AS published_ts
FROM (
    SELECT *, regexp_extract(
        trim(published_at, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d))?)?$',
        ['day', 'time', 'sign', 'hours', 'minutes']) AS parts
    FROM records
)
