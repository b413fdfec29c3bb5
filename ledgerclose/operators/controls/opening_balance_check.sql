-- Openings up to 2025 that differ from what the year before carries forward.
WITH actuals AS (
    SELECT * FROM period_balances WHERE record_type = '0'
), amounts AS (
    SELECT company, if(statement_group IN ('Revenue', 'Expenses'), '339010', account) AS account,
        fiscal_year + 1 AS fiscal_year,
        list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12])
            AS carried,
        0 AS stored
    FROM actuals
    LEFT JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
    UNION ALL
    SELECT company, account, fiscal_year, 0, coalesce(opening, 0)
    FROM actuals
    WHERE (company, fiscal_year - 1) IN (SELECT (company, fiscal_year) FROM actuals)
)
SELECT company, account, fiscal_year,
    sum(carried)::DECIMAL(28, 2) AS expected_opening,
    sum(stored)::DECIMAL(28, 2) AS stored_opening,
    (stored_opening - expected_opening)::DECIMAL(28, 2) AS difference
FROM amounts
WHERE fiscal_year <= 2025
GROUP BY company, account, fiscal_year
HAVING difference <> 0
