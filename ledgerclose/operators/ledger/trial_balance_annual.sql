-- Each actual ledger row of 2025 with its balance for the year.
WITH balances AS (
    SELECT company, account, fiscal_year,
        list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12]) AS net
    FROM period_balances
    WHERE fiscal_year = 2025 AND record_type = '0'
)
SELECT company, account,
    list_filter(texts, lambda t: t.language = 'E')[1].account_name AS account_name,
    account_type, fiscal_year,
    net::DECIMAL(28, 2) AS net_balance,
    greatest(net, 0)::DECIMAL(28, 2) AS debit,
    greatest(-net, 0)::DECIMAL(28, 2) AS credit,
    currency
FROM balances
JOIN companies USING (company)
LEFT JOIN accounts USING (chart, account)
