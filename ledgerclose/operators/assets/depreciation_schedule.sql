-- Every usable asset row's depreciation, worked out month after month in cents.
WITH RECURSIVE months AS (
    SELECT *, 0 AS month_no, 0::HUGEINT AS charged,
        (cost::DECIMAL(28, 2) * 100)::HUGEINT AS remaining
    FROM fixed_assets
    WHERE start_date IS NOT NULL AND cost >= 0 AND life_months BETWEEN 1 AND 1200
        AND (dep_method = 'LINR' OR dep_method = 'DEGR' AND monthly_rate_bp BETWEEN 0 AND 10000)
    UNION ALL
    SELECT * EXCLUDE (due)
        REPLACE (month_no + 1 AS month_no, due AS charged, remaining - due AS remaining)
    FROM (
        SELECT *,
            CASE
                WHEN month_no + 1 = life_months THEN remaining
                WHEN dep_method = 'LINR' THEN (cost::DECIMAL(28, 2) * 100)::HUGEINT // life_months
                ELSE remaining * monthly_rate_bp // 10000
            END AS due
        FROM months
        WHERE month_no < life_months
    )
)
SELECT company, asset, area, month_no,
    last_day(start_date + to_months(month_no - 1)) AS month_end,
    (charged::BIGINT * 0.01)::DECIMAL(18, 2) AS charge,
    (remaining::BIGINT * 0.01)::DECIMAL(18, 2) AS book_value
FROM months
WHERE month_no > 0 AND (retired_on IS NULL OR month_end <= last_day(retired_on))
