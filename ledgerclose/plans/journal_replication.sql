-- Each document with the first and last of three overlapping loads that take it.
SELECT company, document, fiscal_year, posting_date,
    CASE
        WHEN entered_at < TIMESTAMP '2025-04-01' THEN 1
        WHEN entered_at < TIMESTAMP '2026-04-01' THEN 2
        ELSE 3
    END AS first_load,
    CASE
        WHEN entered_at >= TIMESTAMP '2026-03-25' THEN 3
        WHEN entered_at >= TIMESTAMP '2025-03-25' THEN 2
        ELSE 1
    END AS last_load,
    count(line_no) AS line_count,
    coalesce(sum(local_amount) FILTER (side = 'S'), 0)::DECIMAL(28, 2) AS debit,
    coalesce(sum(local_amount) FILTER (side = 'H'), 0)::DECIMAL(28, 2) AS credit
FROM (SELECT DISTINCT * FROM journal_headers)
LEFT JOIN (SELECT DISTINCT * FROM journal_lines) USING (company, document, fiscal_year)
GROUP BY ALL
