-- Actual and planned movements and the actual closing balance, by period and statement group.
WITH ledger AS (
    SELECT company, fiscal_year, record_type, currency, opening,
        coalesce(statement_group, 'Unassigned') AS statement_group,
        [p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12] AS movements
    FROM period_balances
    JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account)
    WHERE record_type IN ('0', '1')
)
SELECT company, fiscal_year, period::INT AS period, statement_group, currency,
    coalesce(sum(movements[period]) FILTER (record_type = '0'), 0)::DECIMAL(28, 2) AS actual,
    coalesce(sum(movements[period]) FILTER (record_type = '1'), 0)::DECIMAL(28, 2) AS plan,
    coalesce(sum(list_sum([opening] || movements[:period])) FILTER (record_type = '0'), 0)
        ::DECIMAL(28, 2) AS closing_balance
FROM ledger, range(1, 13) AS periods(period)
GROUP BY ALL
