-- Each account's balance over all record types at the end of 2024, with its company's totals.
WITH balances AS (
    SELECT company, account,
        sum(list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12]))
            AS net
    FROM period_balances
    WHERE fiscal_year = 2024
    GROUP BY ALL
)
SELECT company, account,
    coalesce(list_filter(texts, lambda t: t.language = 'E')[1].account_name, '') AS account_name,
    coalesce(account_type, '') AS account_type,
    greatest(net, 0)::DECIMAL(28, 2) AS debit,
    greatest(-net, 0)::DECIMAL(28, 2) AS credit,
    net::DECIMAL(28, 2) AS net_balance,
    currency, 2024 AS fiscal_year, 12 AS period,
    (sum(greatest(net, 0)) OVER (PARTITION BY company))::DECIMAL(28, 2) AS total_debit,
    (sum(greatest(-net, 0)) OVER (PARTITION BY company))::DECIMAL(28, 2) AS total_credit
FROM balances
JOIN companies USING (company)
LEFT JOIN accounts USING (chart, account)
