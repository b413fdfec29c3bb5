-- Cash in, out and held per company and period, from the openings of 2023 on.
WITH cash_accounts AS (
    SELECT company, account FROM companies JOIN accounts USING (chart) WHERE is_cash
), postings AS (
    SELECT company, fiscal_year, ((month(posting_date) + 8) % 12 + 1)::INT AS period,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    JOIN cash_accounts USING (company, account)
    WHERE fiscal_year >= 2023
), openings AS (
    SELECT company, sum(opening) AS starting_cash
    FROM period_balances
    JOIN cash_accounts USING (company, account)
    WHERE fiscal_year = 2023 AND record_type = '0'
    GROUP BY company
)
SELECT company, fiscal_year, period,
    sum(greatest(amount, 0))::DECIMAL(28, 2) AS inflow,
    sum(greatest(-amount, 0))::DECIMAL(28, 2) AS outflow,
    sum(amount)::DECIMAL(28, 2) AS net_flow,
    (coalesce(max(starting_cash), 0)
        + sum(sum(amount)) OVER (PARTITION BY company ORDER BY fiscal_year, period)
    )::DECIMAL(28, 2) AS closing_cash
FROM postings
LEFT JOIN openings USING (company)
GROUP BY company, fiscal_year, period
