-- A text is cut into words and the characters between them, each set off by NUL; a skill must fill whole pieces.
WITH texts AS (
    SELECT DISTINCT id, unnest([true, false]) AS is_title, unnest([name, snippet.requirement]) AS text
    FROM raw_vacancies WHERE id != ''
), pieces AS (
    SELECT id, is_title,
           chr(0) || array_to_string(regexp_extract_all(lower(regexp_replace(text, '</?hl>', '', 'g')),
                                                        '(?s)[\p{L}\p{Nd}+#]+|.'), chr(0)) || chr(0) AS cut,
           unnest(['python', 'java', 'sql', 'scala', 'rust', 'data engineer', 'data scientist', 'frontend', 'backend',
                   'r', 'c', 'c++', 'c#', 'kotlin', 'android developer', 'ios developer']) AS skill
    FROM texts
)
SELECT id, skill, bool_or(is_title) AS in_title
FROM pieces
WHERE contains(cut, chr(0) || replace(skill, ' ', chr(0) || ' ' || chr(0)) || chr(0))
GROUP BY ALL
