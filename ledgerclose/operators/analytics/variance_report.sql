-- Actual against planned revenue and expenses in each period of 2025.
WITH movements AS (
    SELECT company, account, period::INT AS period, record_type,
        [p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12][period] AS amount
    FROM period_balances
    JOIN companies USING (company)
    JOIN accounts USING (chart, account), range(1, 13) AS periods(period)
    WHERE fiscal_year = 2025 AND record_type IN ('0', '1')
        AND statement_group IN ('Revenue', 'Expenses')
)
SELECT company, account, period,
    coalesce(sum(amount) FILTER (record_type = '0'), 0)::DECIMAL(28, 2) AS actual,
    coalesce(sum(amount) FILTER (record_type = '1'), 0)::DECIMAL(28, 2) AS plan,
    (actual - plan)::DECIMAL(28, 2) AS variance,
    100 * variance::DOUBLE / nullif(abs(plan), 0)::DOUBLE AS variance_pct,
    abs(variance) > 10000 AND abs(variance) * 10 > abs(plan) AS alert
FROM movements
GROUP BY company, account, period
