-- Each company's debit and credit totals over all record types at the end of 2024.
WITH balances AS (
    SELECT company, account,
        sum(list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12]))
            AS net
    FROM period_balances
    WHERE fiscal_year = 2024 AND company IN (SELECT company FROM companies)
    GROUP BY ALL
)
SELECT company, 2024 AS fiscal_year, 12 AS period,
    sum(greatest(net, 0))::DECIMAL(28, 2) AS total_debit,
    sum(greatest(-net, 0))::DECIMAL(28, 2) AS total_credit
FROM balances
GROUP BY company
