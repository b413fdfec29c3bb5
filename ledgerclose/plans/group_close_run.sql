WITH rates AS (
    SELECT company, chart, period, CASE WHEN currency = 'INR' THEN 1 ELSE (
        SELECT arg_max(rate, rate_date) FROM exchange_rates
        WHERE from_currency = currency AND to_currency = 'INR'
            AND rate_date <= last_day(DATE '2025-03-01' + to_months(period::INTEGER))
    ) END AS rate
    FROM (SELECT *, unnest(range(13)) AS period FROM companies)
), members AS (
    SELECT company, chart, arg_max(rate, period) AS closing_rate
    FROM rates GROUP BY company, chart HAVING count(rate) = 13
), movements AS (
    SELECT false AS internal, company, account, unnest(range(13)) AS period,
        unnest([opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12]) AS amount
    FROM period_balances WHERE record_type = '0' AND fiscal_year = 2025
    UNION ALL
    SELECT true, company,
        CASE WHEN fiscal_year < 2025 AND statement_group IN ('Revenue', 'Expenses') THEN '339010'
            ELSE account END,
        CASE WHEN fiscal_year < 2025 THEN 0 ELSE (month(posting_date) + 8) % 12 + 1 END,
        CASE WHEN side = 'S' THEN -local_amount ELSE local_amount END
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    JOIN members USING (company)
    LEFT JOIN accounts USING (chart, account)
    WHERE fiscal_year <= 2025 AND partner != company AND partner IN (SELECT company FROM members)
), translated AS (
    SELECT internal, company, account, coalesce(statement_group, 'Unassigned') AS statement_group,
        round(sum(amount) * any_value(closing_rate), 2) AS at_closing,
        CASE WHEN statement_group IN ('Revenue', 'Expenses') THEN sum(round(amount * rate, 2))
            ELSE at_closing END AS group_amount
    FROM (
        SELECT internal, company, account, period, coalesce(sum(amount), 0) AS amount
        FROM movements GROUP BY ALL
    )
    JOIN members USING (company)
    JOIN rates USING (company, chart, period)
    LEFT JOIN accounts USING (chart, account)
    GROUP BY internal, company, account, accounts.statement_group
), amounts AS (
    SELECT statement_group, account, internal, group_amount AS amount FROM translated
    UNION ALL
    SELECT 'Translation', NULL, internal, at_closing - group_amount FROM translated
    UNION ALL
    SELECT 'Translation', NULL, false, 0
)
SELECT statement_group, account,
    coalesce(sum(amount) FILTER (NOT internal), 0)::DECIMAL(28,2) AS combined,
    coalesce(sum(amount) FILTER (internal), 0)::DECIMAL(28,2) AS eliminations,
    sum(amount)::DECIMAL(28,2) AS consolidated
FROM amounts
GROUP BY statement_group, account
