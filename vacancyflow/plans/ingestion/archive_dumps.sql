-- DuckDB reads numbers as doubles and keeps repeated keys, so this holds for ordinary records only.
-- uses: dump_file_audit
WITH RECURSIVE elements AS (
    SELECT path, dump_date, run, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS text
    FROM (SELECT path, dump_date, IF(epoch(modified_at) < epoch(TIMESTAMP '2023-11-15'), 1, 2) AS run,
                 (CASE WHEN verdict = 'ok' THEN content END)::JSON -> '$[*]' AS items
          FROM dump_file_audit JOIN dump_files USING (path))
), nodes AS (
    SELECT text, id, parent, key, type, atom::VARCHAR AS atom
    FROM (SELECT DISTINCT text FROM elements), json_tree(text)
), members AS (
    SELECT child.*, IF(holder.type = 'OBJECT', to_json(child.key)::VARCHAR || ':', '') AS label,
           row_number() OVER (PARTITION BY child.text, child.parent
                              ORDER BY IF(holder.type = 'OBJECT', child.key, ''), child.id) AS place
    FROM nodes AS child JOIN nodes AS holder ON holder.text = child.text AND holder.id = child.parent
    WHERE holder.type = 'ARRAY' OR child.type != 'NULL'
), walk AS (
    SELECT text, id, type, atom, '' AS label, []::BIGINT[] AS route FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT members.text, members.id, members.type, members.atom, IF(place > 1, ',', '') || members.label,
           list_append(route, place)
    FROM walk JOIN members ON members.text = walk.text AND members.parent = walk.id
), tokens AS (
    SELECT text, route,
           label || CASE type WHEN 'OBJECT' THEN '{' WHEN 'ARRAY' THEN '['
                              WHEN 'DOUBLE' THEN regexp_replace(atom::DECIMAL(38, 18)::VARCHAR, '\.?0+$', '')
                              ELSE coalesce(atom, 'null') END AS token
    FROM walk
    UNION ALL
    SELECT text, list_append(route, 9223372036854775807), IF(type = 'OBJECT', '}', ']')
    FROM walk WHERE type IN ('OBJECT', 'ARRAY')
), canonical AS (
    SELECT text, string_agg(token, '' ORDER BY route) AS record FROM tokens GROUP BY text
)
SELECT path, position::INTEGER AS position, dump_date, record, min(run) OVER (PARTITION BY record) AS stored_by
FROM elements JOIN canonical USING (text)
