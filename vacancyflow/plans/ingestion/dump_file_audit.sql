WITH files AS (
    SELECT path, modified_at, regexp_extract(path, '(?s)^(.*)/', 1) AS folder,
           TRY_CAST(regexp_extract(path, '(^|/)(\d{4}-\d\d-\d\d)_vacancies\.json$', 2) AS DATE) AS dump_date,
           CASE WHEN json_valid(content) THEN content::JSON END AS document
    FROM dump_files
), judged AS (
    SELECT *, CASE WHEN dump_date IS NULL THEN 'ignored'
                   WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'corrupt'
                   WHEN len(list_filter(json_type(document, '$[*]'), lambda kind: kind != 'OBJECT')) > 0 THEN 'corrupt'
                   WHEN json_array_length(document) = 0 THEN 'empty'
                   ELSE 'ok' END AS verdict
    FROM files
)
SELECT path, folder, dump_date, verdict,
       CASE WHEN verdict IN ('ok', 'empty') THEN json_array_length(document)::BIGINT END AS record_count,
       (make_timestamp(epoch_us(modified_at))::DATE - dump_date)::INT AS days_late
FROM judged
