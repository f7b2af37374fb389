-- uses: file_items AS items, json_fields
SELECT batch AS dump_date, id, name, employer_name, region_name, salary_from, salary_to, currency, published_at
FROM json_fields
