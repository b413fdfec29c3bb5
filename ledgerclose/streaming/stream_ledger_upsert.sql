-- The period totals once all headers and lines have arrived.
SELECT company, account, fiscal_year, ((month(posting_date) + 8) % 12 + 1)::INT AS period,
    count(*) AS line_count,
    coalesce(sum(local_amount) FILTER (side = 'S'), 0)::DECIMAL(28, 2) AS debit,
    coalesce(sum(local_amount) FILTER (side = 'H'), 0)::DECIMAL(28, 2) AS credit,
    coalesce(sum(if(side = 'S', local_amount, -local_amount)), 0)::DECIMAL(28, 2) AS movement
FROM (SELECT DISTINCT * FROM journal_lines)
JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
GROUP BY ALL
