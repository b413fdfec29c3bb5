-- One row per posting of the closing entries.
SELECT entry_id, line_no::INT AS line_no, company, step, description,
    CASE
        WHEN regexp_full_match(entry_date, ' *[0-9]{2}-[A-Za-z]{3}-[0-9]{4} *')
            AND NOT contains(entry_date, '-0000')
        THEN try_strptime(trim(entry_date), '%d-%b-%Y')::DATE
    END AS entry_date,
    posting.account, posting.account_name, posting.debit, posting.credit
FROM (
    SELECT *, unnest(postings) AS posting, generate_subscripts(postings, 1) AS line_no
    FROM closing_entries
)
