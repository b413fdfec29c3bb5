-- Revenue and expenses by every subset of period, business area and cost centre.
WITH postings AS (
    SELECT company, fiscal_year, ((month(posting_date) + 8) % 12 + 1)::INT AS period,
        business_area, cost_center, statement_group,
        coalesce(CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END, 0) AS amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    JOIN companies USING (company)
    JOIN accounts USING (chart, account)
    WHERE statement_group IN ('Revenue', 'Expenses')
)
SELECT company, fiscal_year, grouping(period, business_area, cost_center)::INT AS rolled_up,
    period, business_area, cost_center,
    sum(if(statement_group = 'Revenue', -amount, 0))::DECIMAL(28, 2) AS revenue,
    sum(if(statement_group = 'Expenses', amount, 0))::DECIMAL(28, 2) AS expenses,
    sum(-amount)::DECIMAL(28, 2) AS net_income
FROM postings
GROUP BY company, fiscal_year, CUBE (period, business_area, cost_center)
