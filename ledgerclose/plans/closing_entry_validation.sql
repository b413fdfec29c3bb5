-- The findings on every prepared closing entry.
WITH posted AS (
    SELECT entry_id, count(*) AS found, count(*) - count(accounts.account) AS unknown,
        coalesce(sum(debit), 0) - coalesce(sum(credit), 0) AS imbalance
    FROM (SELECT entry_id, company, unnest(postings, recursive := true) FROM closing_entries)
    LEFT JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
    GROUP BY entry_id
)
SELECT entry_id, company,
    coalesce(found, 0)::INT AS posting_count,
    coalesce(imbalance, 0)::DECIMAL(28, 2) AS difference,
    chart IS NULL AS unknown_company,
    try_strptime(trim(entry_date), '%d-%b-%Y') IS NULL OR contains(entry_date, '-0000')
        OR NOT regexp_full_match(entry_date, ' *[0-9]{2}-[A-Za-z]{3}-[0-9]{4} *') AS bad_date,
    coalesce(unknown, 0)::INT AS unknown_accounts,
    posting_count > 0 AND difference = 0 AND unknown_accounts = 0
        AND NOT unknown_company AND NOT bad_date AS valid
FROM closing_entries
LEFT JOIN companies USING (company)
LEFT JOIN posted USING (entry_id)
