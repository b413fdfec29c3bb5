-- The postings dated in fiscal 2025, with each account's running balance.
SELECT company, account, posting_date, fiscal_year, document, line_no, doc_type, line_text,
    coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount,
    (sum(amount) OVER (
        PARTITION BY company, account ORDER BY posting_date, fiscal_year, document, line_no
    ))::DECIMAL(28, 2) AS running_balance
FROM (SELECT DISTINCT * FROM journal_lines)
JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
WHERE account IS NOT NULL
QUALIFY posting_date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
