-- Each company's trial balance through 2025 in four items.
WITH totals AS (
    SELECT company,
        coalesce(sum(local_amount) FILTER (side = 'S'), 0)::DECIMAL(28, 2) AS debit,
        coalesce(sum(local_amount) FILTER (side = 'H'), 0)::DECIMAL(28, 2) AS credit
    FROM companies
    LEFT JOIN accounts USING (chart)
    LEFT JOIN (SELECT DISTINCT * FROM journal_lines WHERE fiscal_year <= 2025)
        USING (company, account)
    GROUP BY company
)
SELECT company, 'Total Debits' AS item, debit AS amount, NULL::VARCHAR AS text_value FROM totals
UNION ALL SELECT company, 'Total Credits', credit, NULL FROM totals
UNION ALL SELECT company, 'Difference', (debit - credit)::DECIMAL(28, 2), NULL FROM totals
UNION ALL SELECT company, 'Balanced?', NULL, if(debit = credit, 'YES', 'NO') FROM totals
