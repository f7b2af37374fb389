-- uses: page_items AS items, json_fields
SELECT run_date, id, name, employer_name, region_name, salary_from, salary_to, currency, published_at FROM json_fields
