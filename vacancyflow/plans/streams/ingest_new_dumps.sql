-- uses: file_items AS items, json_fields
SELECT path, batch AS dump_date, count(*) AS record_count, count(DISTINCT nullif(id, '')) AS vacancy_count
FROM json_fields GROUP BY ALL
