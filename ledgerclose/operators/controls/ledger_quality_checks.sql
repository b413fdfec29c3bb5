-- Every rule that a journal line or document breaks, one query per rule.
WITH broken AS (
    SELECT 'duplicate_line' AS rule, company, document, fiscal_year, line_no
    FROM journal_lines GROUP BY ALL HAVING count(*) > 1
    UNION ALL SELECT 'missing_field', company, document, fiscal_year, line_no
    FROM journal_lines WHERE account IS NULL OR side IS NULL OR local_amount IS NULL
    UNION ALL SELECT 'bad_side', company, document, fiscal_year, line_no
    FROM journal_lines WHERE side NOT IN ('S', 'H')
    UNION ALL SELECT 'unknown_account', company, document, fiscal_year, line_no
    FROM journal_lines
    ANTI JOIN (FROM companies JOIN accounts USING (chart)) USING (company, account)
    WHERE account IS NOT NULL
    UNION ALL SELECT 'duplicate_header', company, document, fiscal_year, NULL
    FROM journal_headers GROUP BY ALL HAVING count(*) > 1
    UNION ALL SELECT 'no_header', company, document, fiscal_year, NULL
    FROM journal_lines ANTI JOIN journal_headers USING (company, document, fiscal_year)
    UNION ALL SELECT 'no_lines', company, document, fiscal_year, NULL
    FROM journal_headers ANTI JOIN journal_lines USING (company, document, fiscal_year)
    UNION ALL SELECT 'unbalanced', company, document, fiscal_year, NULL
    FROM (SELECT DISTINCT * FROM journal_lines)
    GROUP BY ALL HAVING sum(if(side = 'S', local_amount, -local_amount)) <> 0
    UNION ALL SELECT 'bad_doc_type', company, document, fiscal_year, NULL
    FROM journal_headers WHERE doc_type IS NULL OR doc_type NOT IN ('SA', 'KR', 'DR', 'AA')
    UNION ALL SELECT 'bad_number', company, document, fiscal_year, NULL
    FROM (FROM journal_headers UNION ALL BY NAME FROM journal_lines)
    WHERE NOT regexp_full_match(document, '01[0-9]{8}')
)
SELECT DISTINCT * FROM broken
