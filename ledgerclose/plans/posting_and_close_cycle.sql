WITH closes (month_end, closed_at) AS (
    VALUES (DATE '2026-01-31', TIMESTAMP '2026-02-10'), (DATE '2026-02-28', TIMESTAMP '2026-03-10'),
        (DATE '2026-03-31', TIMESTAMP '2026-04-10')
), prepared AS (
    SELECT company, step, month_end, unnest(postings) AS posting
    FROM closing_entries
    JOIN closes ON upper(trim(entry_date, ' ')) = upper(strftime(month_end, '%d-%b-%Y'))
    WHERE coalesce(list_sum(list_transform(postings, lambda p: p.debit)), 0)
        = coalesce(list_sum(list_transform(postings, lambda p: p.credit)), 0)
), adjustments AS (
    SELECT company, posting.account AS account, month_end, step,
        coalesce(posting.debit, 0)::DECIMAL(28,2) - coalesce(posting.credit, 0) AS amount
    FROM prepared
), movements AS (
    SELECT company, account, last_day(posting_date) AS month,
        CASE WHEN entered_at >= (SELECT min(closed_at) FROM closes WHERE month_end >= posting_date)
            THEN 'rejected' ELSE 'posted' END AS figure,
        CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    UNION ALL
    SELECT company, account, month_end, 'adjustments', amount FROM adjustments
    UNION ALL
    SELECT company, account, last_day(month_end + 1), 'reversals', -amount
    FROM adjustments WHERE step = 2
), shown AS (
    SELECT month_end FROM closes UNION ALL SELECT DATE '2026-04-30'
)
SELECT company, account, month_end,
    coalesce(sum(amount) FILTER (month = month_end AND figure = 'posted'), 0)::DECIMAL(28,2) AS posted,
    coalesce(sum(amount) FILTER (month = month_end AND figure = 'rejected'), 0)::DECIMAL(28,2) AS rejected,
    coalesce(sum(amount) FILTER (month = month_end AND figure = 'adjustments'), 0)::DECIMAL(28,2) AS adjustments,
    coalesce(sum(amount) FILTER (month = month_end AND figure = 'reversals'), 0)::DECIMAL(28,2) AS reversals,
    coalesce(sum(amount) FILTER (figure != 'rejected'), 0)::DECIMAL(28,2) AS balance
FROM movements JOIN shown ON month <= month_end
GROUP BY company, account, month_end
HAVING posted != 0 OR rejected != 0 OR adjustments != 0 OR reversals != 0 OR balance != 0
