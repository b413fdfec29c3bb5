-- The unused numbers between each used document number and the next.
WITH used AS (
    SELECT company, fiscal_year, document::BIGINT AS number,
        lead(number) OVER (PARTITION BY company, fiscal_year ORDER BY number) AS next_number
    FROM journal_headers
    WHERE regexp_full_match(document, '01[0-9]{8}')
)
SELECT company, fiscal_year,
    printf('%010d', number + 1) AS first_missing,
    printf('%010d', next_number - 1) AS last_missing,
    next_number - number - 1 AS missing_count
FROM used
WHERE missing_count > 0
