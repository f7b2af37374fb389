-- uses: file_items
WITH RECURSIVE members AS (
    SELECT row_number() OVER () AS number, batch, NULL::VARCHAR AS field_path, record AS member FROM file_items
    UNION ALL
    SELECT number, batch, concat_ws('.', field_path, key),
           member -> ('/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(member)) AS key FROM members WHERE json_type(member) = 'OBJECT')
)
SELECT field_path,
       CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(member) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(member)), 'null') END AS json_type,
       count(DISTINCT number) AS record_count, min(batch) AS first_date, max(batch) AS last_date
FROM members WHERE field_path IS NOT NULL GROUP BY ALL
