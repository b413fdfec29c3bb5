-- Each company's non-zero positions with its partners from postings dated in fiscal 2025.
SELECT company, partner, account,
    coalesce(sum(local_amount) FILTER (side = 'S'), 0)::DECIMAL(28, 2) AS debit,
    coalesce(sum(local_amount) FILTER (side = 'H'), 0)::DECIMAL(28, 2) AS credit,
    sum(if(side = 'S', local_amount, -local_amount))::DECIMAL(28, 2) AS net_balance
FROM (SELECT DISTINCT * FROM journal_lines)
JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
WHERE partner IS NOT NULL AND posting_date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
GROUP BY company, partner, account
HAVING net_balance <> 0
