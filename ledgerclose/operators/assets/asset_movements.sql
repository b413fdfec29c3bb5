-- The cost of the fixed assets through fiscal 2025.
SELECT company, area, asset_class,
    coalesce(sum(cost) FILTER (start_date < DATE '2025-04-01'), 0)::DECIMAL(28, 2) AS opening_cost,
    coalesce(sum(cost) FILTER (start_date >= DATE '2025-04-01'), 0)::DECIMAL(28, 2) AS acquisitions,
    coalesce(sum(cost) FILTER (retired_on <= DATE '2026-03-31'), 0)::DECIMAL(28, 2) AS retirements,
    (opening_cost + acquisitions - retirements)::DECIMAL(28, 2) AS closing_cost,
    count(*) - count(*) FILTER (retired_on <= DATE '2026-03-31') AS closing_assets
FROM fixed_assets
WHERE start_date <= DATE '2026-03-31'
    AND (retired_on IS NULL OR retired_on >= greatest(start_date, DATE '2025-04-01'))
GROUP BY company, area, asset_class
