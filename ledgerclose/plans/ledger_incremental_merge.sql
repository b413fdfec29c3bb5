-- The stored actuals plus the postings entered from 2026-04-03 on. Period 0 is the opening.
WITH amounts AS (
    SELECT company, account, fiscal_year, false AS is_new, period,
        coalesce(([opening] || [p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11,
            p12])[period + 1], 0)
            AS amount
    FROM period_balances, range(0, 13) AS periods(period)
    WHERE record_type = '0'
    UNION ALL
    SELECT company, account, fiscal_year, true, ((month(posting_date) + 8) % 12 + 1)::INT,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0)
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    WHERE account IS NOT NULL AND entered_at >= TIMESTAMP '2026-04-03'
)
SELECT company, account, fiscal_year,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action,
    count(*) FILTER (is_new) AS added_lines,
    sum(if(period = 0, amount, 0))::DECIMAL(28, 2) AS opening,
    sum(if(period = 1, amount, 0))::DECIMAL(28, 2) AS p01,
    sum(if(period = 2, amount, 0))::DECIMAL(28, 2) AS p02,
    sum(if(period = 3, amount, 0))::DECIMAL(28, 2) AS p03,
    sum(if(period = 4, amount, 0))::DECIMAL(28, 2) AS p04,
    sum(if(period = 5, amount, 0))::DECIMAL(28, 2) AS p05,
    sum(if(period = 6, amount, 0))::DECIMAL(28, 2) AS p06,
    sum(if(period = 7, amount, 0))::DECIMAL(28, 2) AS p07,
    sum(if(period = 8, amount, 0))::DECIMAL(28, 2) AS p08,
    sum(if(period = 9, amount, 0))::DECIMAL(28, 2) AS p09,
    sum(if(period = 10, amount, 0))::DECIMAL(28, 2) AS p10,
    sum(if(period = 11, amount, 0))::DECIMAL(28, 2) AS p11,
    sum(if(period = 12, amount, 0))::DECIMAL(28, 2) AS p12
FROM amounts
GROUP BY company, account, fiscal_year
