-- Gross debits and credits through 2025 for every account of each company's chart.
SELECT company, account,
    list_filter(texts, lambda t: t.language = 'E')[1].account_name AS account_name,
    account_type, statement_group,
    coalesce(sum(local_amount) FILTER (side = 'S'), 0)::DECIMAL(28, 2) AS debit,
    coalesce(sum(local_amount) FILTER (side = 'H'), 0)::DECIMAL(28, 2) AS credit,
    max(currency) FILTER (line_no IS NOT NULL) AS currency,
    (debit - credit)::DECIMAL(28, 2) AS net_balance
FROM companies
JOIN accounts USING (chart)
LEFT JOIN (SELECT DISTINCT * FROM journal_lines WHERE fiscal_year <= 2025) USING (company, account)
GROUP BY 1, 2, 3, 4, 5
