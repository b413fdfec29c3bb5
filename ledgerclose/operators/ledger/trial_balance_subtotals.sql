-- The trial balance at the end of 2024 with subtotals by account type and a total per company.
WITH balances AS (
    SELECT company, coalesce(account_type, '') AS account_type, account,
        sum(list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12]))
            AS net
    FROM period_balances
    JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
    WHERE fiscal_year = 2024
    GROUP BY ALL
), levels AS (
    SELECT company, 'account' AS row_level, account_type, account, net FROM balances
    UNION ALL SELECT company, 'subtotal', account_type, NULL, net FROM balances
    UNION ALL SELECT company, 'total', NULL, NULL, net FROM balances
)
SELECT company, row_level, account_type, account,
    sum(greatest(net, 0))::DECIMAL(28, 2) AS debit,
    sum(greatest(-net, 0))::DECIMAL(28, 2) AS credit,
    sum(net)::DECIMAL(28, 2) AS net_balance
FROM levels
GROUP BY ALL
