-- Least squares with one level per period and a common slope, fitted to 2023 to 2025.
WITH months AS (
    SELECT company, account, period::INT AS period, (year - 2023) * 12 + period AS t,
        coalesce(sum([p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12][period])
            FILTER (fiscal_year = year), 0) AS amount
    FROM period_balances
    JOIN companies USING (company)
    JOIN accounts USING (chart, account), range(2023, 2026) AS years(year),
        range(1, 13) AS periods(period)
    WHERE record_type = '0' AND fiscal_year BETWEEN 2023 AND 2025
        AND statement_group IN ('Revenue', 'Expenses')
    GROUP BY ALL
), centred AS (
    SELECT *, t - (avg(t) OVER (PARTITION BY company, account, period))::INT AS dt FROM months
), slopes AS (
    SELECT company, account, sum(dt * amount)::DOUBLE / sum(dt * dt) AS slope
        FROM centred GROUP BY ALL
)
SELECT company, account, period,
    sum(amount)::DOUBLE / 3 + slope * (36 + period - avg(t)) AS forecast, slope
FROM months
JOIN slopes USING (company, account)
GROUP BY company, account, period, slope
