-- Each logged page once, and whether it is sound.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS response FROM search_pages
)
SELECT search_id, page, run_date, tag, status, response -> '$.items[*]' AS items,
       TRY_CAST(response ->> '$.pages' AS INT) AS pages,
       CASE WHEN json_type(response, '$.found') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(response ->> '$.found' AS BIGINT) END AS found,
       coalesce(json_type(response, '$.items') = 'ARRAY' AND json_type(response, '$.pages') IN ('BIGINT', 'UBIGINT')
                AND len(list_filter(json_type(response, '$.items[*]'), lambda kind: kind != 'OBJECT')) = 0,
                false) AS sound
FROM parsed
