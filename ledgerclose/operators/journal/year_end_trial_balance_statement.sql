-- The trial balance through 2025 as formatted text, dated at the end of that year.
WITH by_account AS (
    SELECT company, false AS is_total, account,
        list_filter(texts, lambda t: t.language = 'E')[1].account_name AS account_name,
            statement_group,
        coalesce(sum(local_amount) FILTER (side = 'S'), 0) AS debited,
        coalesce(sum(local_amount) FILTER (side = 'H'), 0) AS credited
    FROM companies
    JOIN accounts USING (chart)
    LEFT JOIN (SELECT DISTINCT * FROM journal_lines WHERE fiscal_year <= 2025)
        USING (company, account)
    GROUP BY ALL
), by_company AS (
    SELECT company, true, 'TOTAL', '', '',
        coalesce(sum(debited), 0) AS all_debited, coalesce(sum(credited), 0) AS all_credited
    FROM companies
    LEFT JOIN by_account USING (company)
    GROUP BY company
), shown AS (
    SELECT *,
        list_transform([debited, credited, debited - credited], lambda x: CASE
            WHEN x = 0 THEN '-'
            ELSE if(currency = 'INR', '₹', currency) || if(x < 0, ' -', ' ')
                || format('{:,}', round(abs(x))::HUGEINT - (abs(x) % 2 = 0.5)::INT)
        END) AS amounts
    FROM (FROM by_account UNION ALL FROM by_company)
    JOIN companies USING (company)
)
SELECT company, is_total, account, account_name, statement_group,
    amounts[1] AS debit, amounts[2] AS credit, amounts[3] AS net_balance,
    'Trial Balance is ' || if(all_debited = all_credited, 'BALANCED', 'OUT OF BALANCE') AS verdict,
    '31-Mar-2026' AS report_date
FROM shown
JOIN by_company USING (company)
