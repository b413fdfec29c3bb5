-- The ledger of 2026 per cost centre once the balances of 2025 are carried into it.
WITH amounts AS (
    SELECT company, if(statement_group IN ('Revenue', 'Expenses'), '339010', account) AS account,
        cost_center,
        list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12])
            AS carried,
        NULL AS moved
    FROM period_balances
    LEFT JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
    WHERE fiscal_year = 2025 AND record_type = '0'
    UNION ALL
    SELECT company, account, cost_center, 0,
        coalesce(list_sum([p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12]), 0)
    FROM period_balances
    WHERE fiscal_year = 2026 AND record_type = '0'
)
SELECT company, account, cost_center, 2026 AS fiscal_year,
    sum(carried)::DECIMAL(28, 2) AS opening,
    coalesce(sum(moved), 0)::DECIMAL(28, 2) AS movement,
    count(moved) = 0 AS inserted
FROM amounts
GROUP BY company, account, cost_center
HAVING NOT inserted OR opening <> 0
