-- The months of 2024 and 2025 that lie over three standard deviations from the twelve before.
WITH months AS (
    SELECT company, account, year::INT AS year, period::INT AS period,
        coalesce(sum([p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12][period])
            FILTER (fiscal_year = year), 0) AS amount
    FROM period_balances, range(2023, 2026) AS years(year), range(1, 13) AS periods(period)
    WHERE record_type = '0'
    GROUP BY ALL
)
SELECT company, account, year AS fiscal_year, period, amount::DECIMAL(28, 2) AS movement,
    avg(amount::DOUBLE) OVER before AS trailing_mean,
    stddev_samp(amount::DOUBLE) OVER before AS trailing_sd,
    (amount::DOUBLE - trailing_mean) / trailing_sd AS z_score
FROM months
WINDOW before AS (
    PARTITION BY company, account ORDER BY year, period ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY year >= 2024 AND min(amount) OVER before < max(amount) OVER before AND abs(z_score) > 3
