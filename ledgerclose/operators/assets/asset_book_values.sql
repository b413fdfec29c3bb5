-- The book value of the fixed assets through fiscal 2025, from their monthly charges in cents.
WITH RECURSIVE months AS (
    SELECT *, 0 AS month_no, 0::HUGEINT AS charged,
        (cost::DECIMAL(28, 2) * 100)::HUGEINT AS remaining
    FROM fixed_assets
    WHERE cost >= 0 AND life_months BETWEEN 1 AND 1200
        AND (dep_method = 'LINR' OR dep_method = 'DEGR' AND monthly_rate_bp BETWEEN 0 AND 10000)
        AND start_date <= DATE '2026-03-31'
        AND (retired_on IS NULL OR retired_on >= greatest(start_date, DATE '2025-04-01'))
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
        WHERE month_no <= date_diff('month', start_date, least(retired_on, DATE '2026-03-31'))
    )
), assets AS (
    SELECT company, area, asset_class, asset, cost, start_date, retired_on,
        min(remaining)::BIGINT * 0.01 AS left_over,
        sum(if(start_date + to_months(month_no - 1) >= DATE '2025-04-01', charged,
            0))::BIGINT * 0.01
            AS written_off
    FROM months
    GROUP BY ALL
)
SELECT company, area, asset_class,
    sum(if(start_date < DATE '2025-04-01', left_over + written_off, 0))::DECIMAL(28, 2)
        AS opening_value,
    sum(if(start_date < DATE '2025-04-01', 0, cost))::DECIMAL(28, 2) AS acquisitions,
    sum(written_off)::DECIMAL(28, 2) AS depreciation,
    sum(if(retired_on <= DATE '2026-03-31', left_over, 0))::DECIMAL(28, 2) AS retirements,
    (opening_value + acquisitions - depreciation - retirements)::DECIMAL(28, 2) AS closing_value
FROM assets
GROUP BY company, area, asset_class
