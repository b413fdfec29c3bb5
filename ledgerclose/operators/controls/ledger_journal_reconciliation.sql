-- Stored movements that differ from the sum of the period's postings.
WITH amounts AS (
    SELECT company, account, fiscal_year, period::INT AS period,
        coalesce([p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12][period], 0) AS stored,
        0 AS posted
    FROM period_balances, range(1, 13) AS periods(period)
    WHERE record_type = '0'
    UNION ALL
    SELECT company, account, fiscal_year, ((month(posting_date) + 8) % 12 + 1)::INT, 0,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0)
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
)
SELECT company, account, fiscal_year, period,
    sum(stored)::DECIMAL(28, 2) AS ledger_amount,
    sum(posted)::DECIMAL(28, 2) AS journal_amount,
    (ledger_amount - journal_amount)::DECIMAL(28, 2) AS difference
FROM amounts
GROUP BY company, account, fiscal_year, period
HAVING difference <> 0
