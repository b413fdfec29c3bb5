-- The depreciation of March 2026 per cost centre, worked out month after month in cents.
WITH RECURSIVE months AS (
    SELECT *, date_diff('month', start_date, DATE '2026-03-31') + 1 AS run_month,
        0 AS month_no, 0::HUGEINT AS charged, (cost::DECIMAL(28, 2) * 100)::HUGEINT AS remaining
    FROM fixed_assets
    WHERE cost >= 0 AND life_months BETWEEN 1 AND 1200 AND area IN ('01', '15')
        AND (dep_method = 'LINR' OR dep_method = 'DEGR' AND monthly_rate_bp BETWEEN 0 AND 10000)
        AND start_date <= DATE '2026-03-31'
            AND (retired_on IS NULL OR retired_on >= DATE '2026-03-01')
    UNION ALL
    SELECT * EXCLUDE (due)
        REPLACE (month_no + 1 AS month_no, due AS charged, remaining - due AS remaining)
    FROM (
        SELECT *,
            CASE
                WHEN month_no + 1 >= life_months THEN remaining
                WHEN dep_method = 'LINR' THEN (cost::DECIMAL(28, 2) * 100)::HUGEINT // life_months
                ELSE remaining * monthly_rate_bp // 10000
            END AS due
        FROM months
        WHERE month_no < run_month
    )
)
SELECT company, cost_center, count(DISTINCT asset) AS assets,
    sum(if(area = '01', charged, 0)::BIGINT * 0.01)::DECIMAL(28, 2) AS book_charge,
    sum(if(area = '15', charged, 0)::BIGINT * 0.01)::DECIMAL(28, 2) AS tax_charge,
    sum(if(area = '01', remaining, 0)::BIGINT * 0.01)::DECIMAL(28, 2) AS book_value,
    sum(if(area = '15', remaining, 0)::BIGINT * 0.01)::DECIMAL(28, 2) AS tax_value
FROM months
WHERE month_no = run_month
GROUP BY ALL
