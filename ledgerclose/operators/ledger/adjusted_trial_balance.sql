-- The actual balances of 2025 before and after that year's closing entries.
WITH amounts AS (
    SELECT company, account,
        list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12])
            AS stored,
        0 AS debited, 0 AS credited
    FROM period_balances
    WHERE fiscal_year = 2025 AND record_type = '0'
    UNION ALL
    SELECT company, posting.account, 0, coalesce(posting.debit, 0), coalesce(posting.credit, 0)
    FROM (SELECT company, unnest(postings) AS posting FROM closing_entries WHERE fiscal_year = 2025)
)
SELECT company, account,
    sum(stored)::DECIMAL(28, 2) AS unadjusted,
    sum(debited)::DECIMAL(28, 2) AS adjustment_debit,
    sum(credited)::DECIMAL(28, 2) AS adjustment_credit,
    sum(stored + debited - credited)::DECIMAL(28, 2) AS net_balance,
    greatest(net_balance, 0)::DECIMAL(28, 2) AS debit,
    greatest(-net_balance, 0)::DECIMAL(28, 2) AS credit
FROM amounts
GROUP BY company, account
