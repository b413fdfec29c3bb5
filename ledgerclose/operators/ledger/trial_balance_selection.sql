-- The balances of the selected accounts after period 6 of 2025.
WITH balances AS (
    SELECT company, account, sum(list_sum([0, opening, p01, p02, p03, p04, p05, p06])) AS net
    FROM period_balances
    WHERE fiscal_year = 2025
        AND (account BETWEEN '110000' AND '299999' OR starts_with(account, '61')
            OR account > '690000')
        AND account <> '121020'
    GROUP BY ALL
)
SELECT company, account,
    coalesce(account_type, '') AS account_type,
    greatest(net, 0)::DECIMAL(28, 2) AS debit,
    greatest(-net, 0)::DECIMAL(28, 2) AS credit,
    net::DECIMAL(28, 2) AS net_balance,
    (sum(greatest(net, 0)) OVER (PARTITION BY company))::DECIMAL(28, 2) AS total_debit,
    (sum(greatest(-net, 0)) OVER (PARTITION BY company))::DECIMAL(28, 2) AS total_credit
FROM balances
JOIN companies USING (company)
LEFT JOIN accounts USING (chart, account)
WHERE accounts.account_type IS DISTINCT FROM 'M'
