-- Each cost centre's expenses of 2025 against its plan, once all lines have arrived.
WITH expense_accounts AS (
    SELECT company, account FROM companies JOIN accounts
        USING (chart) WHERE statement_group = 'Expenses'
), plans AS (
    SELECT company, cost_center,
        coalesce(sum(list_sum([p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12])), 0)
            AS planned
    FROM period_balances
    JOIN expense_accounts USING (company, account)
    WHERE fiscal_year = 2025 AND record_type = '1'
    GROUP BY ALL
)
SELECT company, cost_center,
    coalesce(sum(if(side = 'S', local_amount, -local_amount)), 0)::DECIMAL(28, 2) AS actual,
    planned::DECIMAL(28, 2) AS plan,
    (actual - planned)::DECIMAL(28, 2) AS overrun,
    coalesce(overrun * 10 > abs(planned), false) AS alert
FROM (SELECT DISTINCT * FROM journal_lines)
JOIN expense_accounts USING (company, account)
LEFT JOIN plans USING (company, cost_center)
WHERE fiscal_year = 2025 AND cost_center IS NOT NULL
GROUP BY company, cost_center, planned
