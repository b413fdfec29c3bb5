-- Movement and running balance by period of the accounts that closing entries touch.
WITH chosen AS (
    SELECT company, fiscal_year, unnest(postings).account AS account FROM closing_entries
), ledger AS (
    SELECT company, account, fiscal_year,
        [opening] || [p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12] AS amounts
    FROM period_balances
    SEMI JOIN chosen USING (company, account, fiscal_year)
    WHERE record_type = '0'
)
SELECT company, account, fiscal_year, period::INT AS period,
    coalesce(sum(amounts[period + 1]), 0)::DECIMAL(28, 2) AS movement,
    coalesce(sum(list_sum(amounts[:period + 1])), 0)::DECIMAL(28, 2) AS running_balance
FROM ledger, range(0, 13) AS periods(period)
GROUP BY ALL
