-- The entry that closes the revenue and expense accounts of 2025.
WITH results AS (
    SELECT company, account,
        sum(list_sum([0, opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12]))
            AS net
    FROM period_balances
    JOIN companies USING (company)
    JOIN accounts USING (chart, account)
    WHERE fiscal_year = 2025 AND record_type = '0' AND statement_group IN ('Revenue', 'Expenses')
    GROUP BY ALL
), entry AS (
    SELECT company, 'close' AS line_kind, account, -net AS amount FROM results
    UNION ALL
    SELECT company, 'result', '339010', sum(net) FROM results GROUP BY company
)
SELECT company, line_kind, account, DATE '2026-03-31' AS entry_date,
    greatest(amount, 0)::DECIMAL(28, 2) AS debit,
    greatest(-amount, 0)::DECIMAL(28, 2) AS credit
FROM entry
WHERE amount <> 0
