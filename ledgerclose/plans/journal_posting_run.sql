-- Each document's totals, and the first reason not to post it.
WITH headers AS (
    SELECT DISTINCT *,
        if(month(posting_date) = 3 AND special_period BETWEEN 13 AND 16,
            special_period, ((month(posting_date) + 8) % 12 + 1)::INT) AS period
    FROM journal_headers
), contents AS (
    SELECT company, document, fiscal_year, count(*) AS lines,
        sum(local_amount) FILTER (side = 'S') AS debited,
        sum(local_amount) FILTER (side = 'H') AS credited,
        count(local_amount) FILTER (side IN ('S', 'H') AND accounts.chart IS NOT NULL) AS good_lines
    FROM (SELECT DISTINCT * FROM journal_lines)
    LEFT JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
    GROUP BY ALL
)
SELECT company, document, fiscal_year,
    coalesce(lines, 0) AS line_count,
    coalesce(debited, 0)::DECIMAL(28, 2) AS debit,
    coalesce(credited, 0)::DECIMAL(28, 2) AS credit,
    CASE
        WHEN entered_at IS NULL THEN 'no_header'
        WHEN lines IS NULL THEN 'no_lines'
        WHEN chart IS NULL THEN 'unknown_company'
        WHEN good_lines < lines THEN 'bad_line'
        WHEN debit <> credit THEN 'unbalanced'
        WHEN len(list_filter(period_control, lambda e:
            e.fiscal_year = fiscal_year AND e.period = period
            AND (e.locked_at IS NULL OR e.locked_at > entered_at))) > 0 THEN 'posted'
        ELSE 'period_closed'
    END AS status
FROM (FROM headers FULL JOIN contents USING (company, document, fiscal_year))
LEFT JOIN companies USING (company)
