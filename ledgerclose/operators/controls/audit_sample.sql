-- The debit lines of 2025 that each company's hundred sampling points fall into.
WITH population AS (
    SELECT company, document, line_no, local_amount,
        sum(local_amount) OVER (PARTITION BY company ORDER BY document, line_no) AS through,
        sum(local_amount) OVER (PARTITION BY company) AS whole
    FROM (SELECT DISTINCT * FROM journal_lines)
    WHERE fiscal_year = 2025 AND side = 'S' AND local_amount > 0
)
SELECT company, document, line_no, local_amount,
    through::DECIMAL(28, 2) AS cumulative_amount, count(*)::INT AS hits
FROM population, range(1, 101) AS points(k)
WHERE whole * k > (through - local_amount) * 100 AND whole * k <= through * 100
GROUP BY ALL
