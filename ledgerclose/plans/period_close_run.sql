-- Each company's totals for 2025 after its accepted closing entries, and whether it is locked.
WITH postings AS (
    SELECT entry_id, company, unnest(postings, recursive := true)
    FROM closing_entries
    WHERE fiscal_year = 2025
), accepted AS (
    SELECT entry_id
    FROM postings
    JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
    GROUP BY entry_id
    HAVING count(accounts.account) = count(*) AND coalesce(sum(debit), 0) = coalesce(sum(credit), 0)
), balances AS (
    SELECT company, account, sum(amount) AS net
    FROM (
        SELECT company, account,
            list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12])
                AS amount
        FROM period_balances
        WHERE fiscal_year = 2025 AND record_type = '0'
        UNION ALL
        SELECT company, account, list_sum([0, debit, -credit]) FROM postings JOIN accepted
            USING (entry_id)
    )
    GROUP BY ALL
), counts AS (
    SELECT company, count(accepted.entry_id) AS good, count(*) - good AS bad
    FROM closing_entries
    LEFT JOIN accepted USING (entry_id)
    WHERE fiscal_year = 2025
    GROUP BY company
)
SELECT company,
    coalesce(max(good), 0) AS accepted_entries,
    coalesce(max(bad), 0) AS rejected_entries,
    sum(if(net > 0, net, 0))::DECIMAL(28, 2) AS total_debit,
    sum(if(net < 0, -net, 0))::DECIMAL(28, 2) AS total_credit,
    coalesce(sum(-net) FILTER (statement_group IN ('Revenue', 'Expenses')), 0)::DECIMAL(28, 2)
        AS net_income,
    total_debit = total_credit AS locked
FROM companies
LEFT JOIN counts USING (company)
LEFT JOIN balances USING (company)
LEFT JOIN accounts USING (chart, account)
GROUP BY company
