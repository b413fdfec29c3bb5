-- The balances of 2025 in INR. Period 0 is the opening.
WITH movements AS (
    SELECT company, account, currency, statement_group, period,
        last_day(DATE '2025-03-01' + to_months(period::INT)) AS month_end,
        coalesce(sum(
            ([opening] || [p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12])[period + 1]
        ), 0) AS amount
    FROM period_balances
    JOIN companies USING (company)
    LEFT JOIN accounts USING (chart, account), range(0, 13) AS periods(period)
    WHERE fiscal_year = 2025 AND record_type = '0'
    GROUP BY ALL
), rated AS (
    SELECT movements.*, if(currency = 'INR', 1, rate) AS factor
    FROM movements
    ASOF LEFT JOIN (FROM exchange_rates WHERE to_currency = 'INR')
        ON from_currency = currency AND month_end >= rate_date
)
SELECT company, account,
    sum(amount)::DECIMAL(28, 2) AS local_balance,
    round(sum(amount) * max(factor) FILTER (period = 12), 2)::DECIMAL(28, 2) AS closing_rate_amount,
    CASE
        WHEN (statement_group IN ('Revenue', 'Expenses')) IS NOT TRUE THEN closing_rate_amount
        WHEN count(factor) = 13 THEN sum(round(amount * factor, 2))::DECIMAL(28, 2)
    END AS group_amount,
    (closing_rate_amount - group_amount)::DECIMAL(28, 2) AS translation_difference
FROM rated
GROUP BY company, account, statement_group
