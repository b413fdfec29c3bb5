-- Each company's five accounts that changed most from 2024 to 2025, with their three largest lines.
WITH lines AS (
    SELECT company, account, fiscal_year, document, line_no, line_text,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN companies USING (company)
    JOIN accounts USING (chart, account)
    WHERE statement_group IN ('Revenue', 'Expenses') AND fiscal_year IN (2024, 2025)
), changes AS (
    SELECT company, account,
        sum(if(fiscal_year = 2025, amount, -amount))::DECIMAL(28, 2) AS year_change,
        (row_number() OVER (PARTITION BY company ORDER BY abs(year_change) DESC, account))::INT
            AS account_rank
    FROM lines
    GROUP BY company, account
    HAVING max(fiscal_year) = 2025
)
SELECT company, account_rank,
    (row_number() OVER (PARTITION BY company, account ORDER BY abs(amount) DESC, document,
        line_no))::INT
        AS line_rank,
    account, year_change, document, line_no, amount, line_text
FROM lines
JOIN changes USING (company, account)
WHERE fiscal_year = 2025 AND account_rank <= 5
QUALIFY line_rank <= 3
