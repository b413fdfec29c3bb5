-- Each closing entry's postings, followed by their total.
WITH entries AS (
    SELECT entry_id, company, postings,
        concat('Step ', step, ': ', description, ' — ', entry_date) AS heading
    FROM closing_entries
), postings AS (
    SELECT entry_id, company, heading,
        unnest(postings) AS posting, generate_subscripts(postings, 1) AS line_no
    FROM entries
)
SELECT entry_id, line_no::INT AS line_no, company, heading, posting.account, posting.account_name,
    coalesce(posting.debit, 0)::DECIMAL(28, 2) AS debit,
    coalesce(posting.credit, 0)::DECIMAL(28, 2) AS credit
FROM postings
UNION ALL
SELECT entry_id, count(line_no)::INT + 1, company, heading, '', 'TOTAL',
    coalesce(sum(posting.debit), 0)::DECIMAL(28, 2),
    coalesce(sum(posting.credit), 0)::DECIMAL(28, 2)
FROM entries
LEFT JOIN postings USING (entry_id, company, heading)
GROUP BY entry_id, company, heading
