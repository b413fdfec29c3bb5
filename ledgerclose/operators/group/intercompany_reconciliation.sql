-- Both companies' views of their mutual position on 2026-03-31, in the documents' currency.
WITH postings AS (
    SELECT company, least(company, partner) AS company_a, greatest(company, partner) AS company_b,
        doc_currency, coalesce(if(side = 'S', doc_amount, -doc_amount), 0) AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    JOIN companies USING (company)
    JOIN accounts USING (chart, account)
    WHERE posting_date <= DATE '2026-03-31' AND partner NOT IN ('', company)
        AND statement_group IN ('Assets', 'Liabilities')
)
SELECT company_a, company_b, doc_currency,
    coalesce(sum(amount) FILTER (company = company_a), 0)::DECIMAL(28, 2) AS net_a,
    coalesce(sum(amount) FILTER (company = company_b), 0)::DECIMAL(28, 2) AS net_b,
    sum(amount)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN count(DISTINCT company) = 1 THEN 'one_sided'
        WHEN difference = 0 THEN 'matched'
        ELSE 'different'
    END AS status
FROM postings
GROUP BY company_a, company_b, doc_currency
