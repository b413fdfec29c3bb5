-- The balance sheet and income statement of 2025 in natural signs.
WITH balances AS (
    SELECT company, account,
        CASE
            WHEN statement_group IN ('Assets', 'Liabilities', 'Equity') THEN 'balance_sheet'
            WHEN statement_group IN ('Revenue', 'Expenses') THEN 'income_statement'
            ELSE 'unassigned'
        END AS statement,
        if(statement = 'unassigned', 'Unassigned', statement_group) AS shown_group,
        if(statement_group IN ('Liabilities', 'Equity', 'Revenue'), -1, 1)
            * list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12])
                AS shown
    FROM period_balances
    JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
    WHERE fiscal_year = 2025 AND record_type = '0'
), levels AS (
    SELECT company, 'account' AS row_level, statement, shown_group AS statement_group, account,
        shown
    FROM balances
    UNION ALL
    SELECT company, 'group', statement, shown_group, NULL, shown FROM balances
    UNION ALL
    SELECT company, 'statement', statement, NULL, NULL,
        if(shown_group IN ('Liabilities', 'Equity', 'Expenses'), -shown, shown)
    FROM balances
)
SELECT company, row_level, statement, statement_group, account, sum(shown)::DECIMAL(28, 2) AS amount
FROM levels
GROUP BY ALL
