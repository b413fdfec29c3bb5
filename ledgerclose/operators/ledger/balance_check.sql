-- Debit and credit totals of the actual account balances at the end of every period.
WITH balances AS (
    SELECT company, fiscal_year, period::INT AS period, account,
        sum(list_sum(
            [0, opening] || [p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12][:period]
        )) AS net
    FROM period_balances, range(1, 13) AS periods(period)
    WHERE record_type = '0'
    GROUP BY ALL
)
SELECT company, fiscal_year, period,
    sum(greatest(net, 0))::DECIMAL(28, 2) AS total_debit,
    sum(greatest(-net, 0))::DECIMAL(28, 2) AS total_credit,
    sum(net)::DECIMAL(28, 2) AS difference,
    abs(sum(net)) < 0.01 AS balanced
FROM balances
GROUP BY ALL
