-- One row of `json_fields` per `batch` and record. Records are equal if their non-null values are.
-- uses: json_fields
WITH contents AS (
    SELECT record,
           list(fullkey || '=' || CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN atom::DOUBLE::VARCHAR
                                       ELSE coalesce(atom::VARCHAR, type) END ORDER BY fullkey) AS content
    FROM (SELECT DISTINCT record FROM json_fields) AS texts, json_tree(texts.record)
    WHERE type != 'NULL'
    GROUP BY record
)
SELECT *, count(*) OVER (PARTITION BY batch, content) AS copies
FROM json_fields JOIN contents USING (record)
QUALIFY row_number() OVER (PARTITION BY batch, content) = 1
