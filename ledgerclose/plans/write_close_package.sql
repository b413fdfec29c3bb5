-- The summary that the package of 2025 must hold.
WITH totals AS (
    SELECT company,
        coalesce(sum(local_amount) FILTER (side = 'S'), 0) AS debit,
        coalesce(sum(local_amount) FILTER (side = 'H'), 0) AS credit
    FROM companies
    LEFT JOIN accounts USING (chart)
    LEFT JOIN (SELECT DISTINCT * FROM journal_lines WHERE fiscal_year <= 2025)
        USING (company, account)
    GROUP BY company
)
SELECT company,
    unnest(['Total Debits', 'Total Credits', 'Difference', 'Balanced?']) AS item,
    unnest([debit, credit, debit - credit, NULL])::DECIMAL(28, 2) AS amount,
    unnest([NULL, NULL, NULL, if(debit = credit, 'YES', 'NO')]) AS text_value
FROM totals
