-- Each account of 2025 before the close, its closing posting and its next opening.
WITH actuals AS (
    SELECT company, account,
        list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12]) AS amount
    FROM period_balances
    WHERE fiscal_year = 2025 AND record_type = '0'
), moved AS (
    SELECT company, account, amount,
        if(statement_group IN ('Revenue', 'Expenses') AND account <> '339010', amount, 0) AS result
    FROM actuals
    JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
)
SELECT company, account,
    sum(amount)::DECIMAL(28, 2) AS pre_close,
    sum(posting)::DECIMAL(28, 2) AS closing_posting,
    sum(amount + posting)::DECIMAL(28, 2) AS next_opening
FROM (
    SELECT company, account, amount, -result AS posting FROM moved
    UNION ALL
    SELECT company, '339010', 0, result FROM moved
)
GROUP BY ALL
