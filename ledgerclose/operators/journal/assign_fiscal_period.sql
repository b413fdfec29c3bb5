-- Each document's fiscal year and period under the April to March calendar.
SELECT company, document, fiscal_year, posting_date,
    year(posting_date - INTERVAL 3 MONTH)::INT AS derived_year,
    if(is_special, special_period, ((month(posting_date) + 8) % 12 + 1)::INT) AS period,
    special_period IS NOT NULL AND NOT is_special AS special_ignored,
    derived_year = fiscal_year AS year_matches
FROM (
    SELECT DISTINCT *, month(posting_date) = 3 AND special_period BETWEEN 13 AND 16 AS is_special
    FROM journal_headers
)
