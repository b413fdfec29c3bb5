-- Documents whose items differ from their lines on the control accounts.
WITH items AS (
    SELECT company, document, fiscal_year, party_type,
        sum(coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0)) AS amount
    FROM subledger_items
    GROUP BY ALL
), control_lines AS (
    SELECT company, document, fiscal_year, account_type AS party_type,
        sum(coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0)) AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN companies USING (company)
    JOIN accounts USING (chart, account)
    WHERE account_type IN ('D', 'K')
    GROUP BY ALL
)
SELECT company, document, fiscal_year, party_type,
    coalesce(items.amount, 0)::DECIMAL(28, 2) AS subledger_amount,
    coalesce(control_lines.amount, 0)::DECIMAL(28, 2) AS journal_amount,
    (subledger_amount - journal_amount)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN items.amount IS NULL THEN 'journal_only'
        WHEN control_lines.amount IS NULL THEN 'subledger_only'
        ELSE 'different'
    END AS status
FROM items
FULL JOIN control_lines USING (company, document, fiscal_year, party_type)
WHERE difference <> 0
