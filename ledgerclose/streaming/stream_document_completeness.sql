-- The documents that are still incomplete once all headers and lines have arrived.
SELECT company, document, fiscal_year,
    count(line_no) AS line_count,
    coalesce(sum(if(side = 'S', local_amount, -local_amount)), 0)::DECIMAL(28, 2) AS imbalance,
    CASE
        WHEN count(posting_date) = 0 THEN 'no_header'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN list(line_no::BIGINT ORDER BY line_no) <> range(1, line_count + 1) THEN 'line_gap'
        WHEN imbalance <> 0 THEN 'unbalanced'
    END AS status
FROM (SELECT DISTINCT * FROM journal_headers)
FULL JOIN (SELECT DISTINCT * FROM journal_lines) USING (company, document, fiscal_year)
GROUP BY company, document, fiscal_year
HAVING status IS NOT NULL
