-- DuckDB has no XML parser: a sheet counts as well-formed if its root is closed.
WITH sheets AS (
    SELECT rate_date, regexp_extract_all(body::VARCHAR, '<Valute[ >].*?</Valute>') AS entries
    FROM rate_documents
    WHERE regexp_matches(body::VARCHAR, '</ValCurs>( |\\x0A|\\x0D)*$')
), entries AS (
    SELECT rate_date, position, regexp_extract(entry, '<CharCode>(.*?)</CharCode>', 1) AS currency,
           regexp_extract(entry, '<Nominal>([0-9]+)</Nominal>', 1) AS nominal,
           regexp_extract(entry, '<Value> *([+-]?[0-9]*[.,]?[0-9]*) *</Value>', 1) AS price
    FROM (SELECT rate_date, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM sheets)
)
SELECT rate_date, currency,
       TRY_CAST(replace(price, ',', '.') AS DOUBLE) / nullif(TRY_CAST(nominal AS DOUBLE), 0) AS rate
FROM entries
WHERE currency != ''
QUALIFY row_number() OVER (PARTITION BY rate_date, currency ORDER BY position) = 1
