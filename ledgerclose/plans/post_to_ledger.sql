-- The ledger that follows from the journal; each posting counts in its own year and all later ones.
WITH postings AS (
    SELECT company, account, fiscal_year AS posted_year,
        ((month(posting_date) + 8) % 12 + 1)::INT AS month,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    WHERE account IS NOT NULL
), by_year AS (
    SELECT company, account, fiscal_year, if(posted_year = fiscal_year, month, 0) AS period, amount
    FROM postings
    JOIN (SELECT DISTINCT posted_year AS fiscal_year FROM postings) ON posted_year <= fiscal_year
)
SELECT company, account, fiscal_year, '0' AS record_type,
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
FROM by_year
GROUP BY company, account, fiscal_year
