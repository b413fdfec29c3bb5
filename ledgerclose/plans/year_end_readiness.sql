WITH asset_lines AS (
    SELECT company, side, local_amount
    FROM (SELECT DISTINCT * FROM journal_lines)
    JOIN (SELECT DISTINCT * FROM journal_headers) USING (company, document, fiscal_year)
    JOIN companies USING (company)
    JOIN accounts USING (chart, account)
    WHERE account_type = 'A' AND doc_type = 'AA' AND posting_date BETWEEN '2025-04-01' AND '2026-03-31'
), figures AS (
    SELECT DISTINCT company, 'periods' AS check_name, entry.period AS counted, 0 AS amount
    FROM (SELECT company, unnest(period_control) AS entry FROM companies)
    WHERE entry.fiscal_year = 2025 AND entry.period BETWEEN 1 AND 12 AND entry.locked_at IS NOT NULL
    UNION ALL
    SELECT company, CASE party_type WHEN 'D' THEN 'customer_items' WHEN 'K' THEN 'supplier_items' END,
        1, CASE WHEN side = 'S' THEN local_amount ELSE -local_amount END
    FROM subledger_items WHERE posting_date <= '2026-03-31' AND cleared_on IS NULL
    UNION ALL
    SELECT company, 'acquisitions', NULL, cost FROM fixed_assets
    WHERE area = '01' AND start_date BETWEEN '2025-04-01' AND '2026-03-31'
    UNION ALL
    SELECT company, 'retirements', NULL, cost FROM fixed_assets
    WHERE area = '01' AND retired_on BETWEEN '2025-04-01' AND '2026-03-31'
    UNION ALL
    SELECT company, CASE side WHEN 'S' THEN 'acquisitions' WHEN 'H' THEN 'retirements' END,
        NULL, -local_amount
    FROM asset_lines
), checks AS (
    SELECT company, check_name,
        CASE WHEN check_name = 'periods' THEN 12 - count(counted)
            WHEN check_name LIKE '%items' THEN count(counted)
            ELSE (coalesce(sum(figures.amount), 0) != 0)::BIGINT END AS findings,
        coalesce(sum(figures.amount), 0)::DECIMAL(28,2) AS amount
    FROM (
        SELECT company, unnest(
            ['periods', 'customer_items', 'supplier_items', 'acquisitions', 'retirements']
        ) AS check_name FROM companies
    )
    LEFT JOIN figures USING (company, check_name)
    GROUP BY company, check_name
)
SELECT *, sum(findings) OVER (PARTITION BY company) = 0 AS ready FROM checks
