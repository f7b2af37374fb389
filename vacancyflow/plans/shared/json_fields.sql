-- The flat fields of the JSON `record` in each row of `items`.
SELECT *, record ->> '$.id' AS id, record ->> '$.name' AS name, record ->> '$.employer.name' AS employer_name,
       record ->> '$.area.name' AS region_name, TRY_CAST(record ->> '$.salary.from' AS DOUBLE) AS salary_from,
       TRY_CAST(record ->> '$.salary.to' AS DOUBLE) AS salary_to, record ->> '$.salary.currency' AS currency,
       record ->> '$.experience.name' AS experience_label, record ->> '$.employment.name' AS employment,
       record ->> '$.published_at' AS published_at
FROM items
