-- The other lines of documents that move cash, summed per account.
WITH counter_lines AS (
    SELECT company, fiscal_year, document, account, statement_group,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    LEFT JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
    QUALIFY bool_or(is_cash) OVER (PARTITION BY company, document, fiscal_year)
        AND is_cash IS NOT TRUE
)
SELECT company, fiscal_year, account, statement_group,
    count(DISTINCT document) AS documents,
    sum(greatest(-amount, 0))::DECIMAL(28, 2) AS inflow,
    sum(greatest(amount, 0))::DECIMAL(28, 2) AS outflow,
    sum(-amount)::DECIMAL(28, 2) AS net_flow
FROM counter_lines
GROUP BY ALL
