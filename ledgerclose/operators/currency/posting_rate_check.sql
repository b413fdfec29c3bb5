-- Foreign-currency invoice postings that miss the day's rate by over 2 percent, or have no rate.
WITH postings AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    JOIN companies USING (company)
    WHERE doc_type IN ('DR', 'KR') AND doc_currency <> currency
        AND doc_amount IS NOT NULL AND local_amount IS NOT NULL
)
SELECT company, document, fiscal_year, line_no, posting_date, doc_currency, doc_amount,
    local_amount,
    rate,
    round(doc_amount::DECIMAL(20, 2) * rate, 2)::DECIMAL(28, 2) AS expected,
    (local_amount - expected)::DECIMAL(28, 2) AS deviation
FROM postings
ASOF LEFT JOIN exchange_rates
    ON from_currency = doc_currency AND to_currency = currency AND posting_date >= rate_date
WHERE rate IS NULL OR abs(deviation) > 0.01 AND abs(deviation) * 50 > abs(expected)
