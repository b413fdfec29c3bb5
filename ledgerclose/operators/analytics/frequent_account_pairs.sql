-- The debit and credit account pairs held by at least one document in 200, from all pairs.
SELECT debited.account AS debit_account, credited.account AS credit_account,
    count(DISTINCT (company, document, fiscal_year)) AS document_estimate
FROM journal_lines AS debited
JOIN journal_lines AS credited USING (company, document, fiscal_year)
WHERE debited.side = 'S' AND credited.side = 'H'
    AND debited.account IS NOT NULL AND credited.account IS NOT NULL
GROUP BY debit_account, credit_account
HAVING document_estimate * 200 >= (
    SELECT count(DISTINCT (company, document, fiscal_year)) FROM journal_lines)
